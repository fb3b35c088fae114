"""Row-level extracts for ad hoc analysis: filtered event logs, and lists of users and posts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedgauge.functions.dates import between_days, between_times, trailing_days
from feedgauge.functions.events import is_delivered, views_and_likes
from feedgauge.functions.hashing import hash_bucket
from feedgauge.operators.anomalies import monitoring_window
from feedgauge.operators.power import build_user_pool
from feedgauge.plans.defaults import (
    AB_END,
    AB_START,
    CONTROL_GROUP,
    NOW,
    RUN_DATE,
    TEST_GROUP,
)
from feedgauge.sources.tables import FEED, MESSAGES, POSTS, read_logs


def feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema-validated feed log with each event's UTC date."""
    return FEED.read(spark, data_dir)


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema-validated message log with each event's UTC date."""
    return MESSAGES.read(spark, data_dir)


def combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and message logs, filling missing columns with nulls."""
    feed, messages = read_logs(spark, data_dir)
    return feed.withColumn("service", lit("feed")).unionByName(
        messages.withColumn("service", lit("messenger")), allowMissingColumns=True
    )


def message_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered messages as a weighted edge list for network analysis, excluding personal attributes."""
    delivered = MESSAGES.read(spark, data_dir).filter(is_delivered())
    return delivered.selectExpr(
        "user_id AS sender_id", "receiver_id", "time AS sent_at", "1 AS weight"
    )


def yesterday_feed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed events covered by the daily load: those from the day before ``run_date``."""
    return FEED.read(spark, data_dir, trailing_days(run_date, 1))


def messages_between(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AB_START,
    last_day: date = AB_END,
) -> DataFrame:
    """Return message events from ``first_day`` to ``last_day`` inclusive."""
    return MESSAGES.read(spark, data_dir, between_days(first_day, last_day))


def monitored_feed(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return feed events for the alert run at ``now``, from yesterday through the last complete 15-minute interval."""
    return FEED.read(spark, data_dir, between_times(*monitoring_window(now)))


def feed_of_groups(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[int] = (CONTROL_GROUP, TEST_GROUP),
) -> DataFrame:
    """Return feed events for the given experiment groups."""
    return FEED.read(spark, data_dir).filter(col("exp_group").isin(list(groups)))


def heavy_viewers(spark: SparkSession, data_dir: str, threshold: int = 30) -> DataFrame:
    """Return view and like counts for users with at least ``threshold`` views."""
    return build_user_pool(FEED.read(spark, data_dir)).filter(col("views") >= threshold)


def single_service_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who appear in only one service's log, with the name of that service."""
    feed_users, senders = (
        log.select("user_id").distinct() for log in read_logs(spark, data_dir)
    )
    feed_only = feed_users.join(senders, "user_id", "left_anti").withColumn(
        "service", lit("feed")
    )
    return feed_only.union(
        senders.join(feed_users, "user_id", "left_anti").withColumn(
            "service", lit("messenger")
        )
    )


def senders_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view and like counts for feed users who also use the messenger."""
    feed, messages = read_logs(spark, data_dir)
    return build_user_pool(feed).join(
        messages.select("user_id").distinct(), "user_id", "left_semi"
    )


def user_buckets(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Return each feed user's hash bucket, as assigned in all bucketed tests."""
    users = FEED.read(spark, data_dir).select("user_id").distinct()
    return users.withColumn("bucket_no", hash_bucket("user_id", buckets))


def post_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post in the posts table with its author and all-time view and like counts, defaulting to 0."""
    reactions = FEED.read(spark, data_dir).groupBy("post_id").agg(*views_and_likes())
    posts = POSTS.read(spark, data_dir).select("post_id", "author_id").distinct()
    return posts.join(reactions, "post_id", "left").fillna(0, ["views", "likes"])
