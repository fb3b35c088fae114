"""Daily, weekly and monthly activity trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lag, min_by, struct

from feedgauge.functions.columns import totals
from feedgauge.functions.dates import (
    format_utc_time,
    period_start,
    quarter_hour_start,
    utc_date,
)
from feedgauge.functions.events import views_and_likes
from feedgauge.operators import engagement
from feedgauge.operators.events import app_events
from feedgauge.operators.series import campaign_flag
from feedgauge.plans.defaults import CAMPAIGN_END, CAMPAIGN_START
from feedgauge.sources.tables import FEED, read_logs


def _count_daily_users_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    by_service_date = app_events(*read_logs(spark, data_dir)).groupBy(
        "service", "event_date"
    )
    return by_service_date.agg(count_distinct("user_id").alias("users"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by service, event date and arrival date."""
    events_df = app_events(*read_logs(spark, data_dir))
    grouped = events_df.groupBy(
        "service", "event_date", utc_date("received_at").alias("received_date")
    )
    return grouped.agg(count("*").alias("events"))


def collector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events received by the collector per 15-minute bucket, across both services."""
    by_bucket = app_events(*read_logs(spark, data_dir)).groupBy(
        quarter_hour_start("received_at").alias("ts")
    )
    return by_bucket.agg(count("*").alias("events"))


def daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views and likes by UTC time of day in 15-minute buckets, across all dates."""
    buckets_df = (
        FEED.read(spark, data_dir)
        .groupBy(quarter_hour_start("time").alias("ts"))
        .agg(*views_and_likes())
    )
    return buckets_df.groupBy(format_utc_time("ts").alias("hm")).agg(
        *totals("views", "likes")
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views, likes and messages by calendar year and month."""
    by_month = app_events(*read_logs(spark, data_dir)).groupBy(
        period_start("event_date", "month").alias("month")
    )
    return by_month.agg(*totals("views", "likes", "messages"))


def weekly_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views, likes and messages by week and traffic source."""
    events_df = app_events(*read_logs(spark, data_dir))
    by_week_source = events_df.groupBy(
        period_start("event_date", "week").alias("week_start"), "source"
    )
    return by_week_source.agg(*totals("views", "likes", "messages"))


def quietest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active day with the lowest DAU per service and week, breaking ties by earliest date."""
    by_service_week = _count_daily_users_by_service(spark, data_dir).groupBy(
        "service", period_start("event_date", "week").alias("week_start")
    )
    return by_service_week.agg(
        min_by("event_date", struct("users", "event_date")).alias("event_date"),
        F.min("users").alias("users"),
    )


def audience_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's DAU alongside the DAU of its previous active day."""
    previous_users = lag("users").over(
        Window.partitionBy("service").orderBy("event_date")
    )
    return _count_daily_users_by_service(spark, data_dir).withColumn(
        "previous_users", previous_users
    )


def smoothed_audience(
    spark: SparkSession, data_dir: str, window_radius: int = 2
) -> DataFrame:
    """Compute a centered moving average of DAU per service, over up to ``window_radius`` active days on each side."""
    centered_window = (
        Window.partitionBy("service")
        .orderBy("event_date")
        .rowsBetween(-window_radius, window_radius)
    )
    return _count_daily_users_by_service(spark, data_dir).withColumn(
        "smoothed_users", avg("users").over(centered_window)
    )


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily feed and messenger metrics for dates with activity in both services."""
    feed_df, messages_df = read_logs(spark, data_dir)
    daily_messages_df = messages_df.groupBy("event_date").agg(
        count_distinct("user_id").alias("senders"),
        count("receiver_id").alias("messages"),
    )
    return engagement.feed_days(feed_df).join(daily_messages_df, "event_date")


def engagement_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, likes and total actions per active feed user."""
    return engagement.feed_days(FEED.read(spark, data_dir)).selectExpr(
        "event_date",
        "views / dau AS views_per_user",
        "likes / dau AS likes_per_user",
        "(views + likes) / dau AS actions_per_user",
    )


def flagged_feed_days(
    spark: SparkSession,
    data_dir: str,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
) -> DataFrame:
    """Return daily feed metrics with ``in_campaign`` set to 1 on campaign dates, for chart shading."""
    daily_metrics_df = engagement.feed_days(FEED.read(spark, data_dir))
    return daily_metrics_df.withColumn(
        "in_campaign", campaign_flag(campaign_start, campaign_end)
    )
