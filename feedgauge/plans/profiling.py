"""Data profiling jobs for log completeness and the distribution of activity across users and segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    lower,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from feedgauge.functions.columns import (
    unpivot_dimensions,
    floor_steps,
    round_half_even,
    total,
)
from feedgauge.functions.dates import between_days
from feedgauge.functions.events import ctr, is_like, is_view, views_and_likes
from feedgauge.operators.anomalies import PLATFORMS
from feedgauge.operators.events import app_events
from feedgauge.operators.power import build_user_pool
from feedgauge.plans.defaults import RUN_DATE
from feedgauge.sources.tables import FEED, read_logs


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed row count and the non-null count of each nullable column."""
    nullable_cols = (
        "post_id",
        "action",
        "gender",
        "age",
        "os",
        "source",
        "country",
        "exp_group",
    )
    by_date = FEED.read(spark, data_dir).groupBy("event_date")
    return by_date.agg(
        count("*").alias("row_count"),
        *[count(name).alias(f"with_{name}") for name in nullable_cols],
    )


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, likes and all other rows per day and platform, to detect client logging errors."""
    grouped = FEED.read(spark, data_dir).groupBy("event_date", "os")
    return grouped.agg(
        *views_and_likes(), count_if(~is_view() & ~is_like()).alias("other_rows")
    )


def attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each user attribute across both logs, for filter menus and data quality checks."""
    attributes = unpivot_dimensions(
        ("gender", "age", "os", "source", "country"), "attribute", "value"
    )
    return app_events(*read_logs(spark, data_dir)).select(attributes).distinct()


def _join_daily_country_counts(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    """Join feed and message row counts on day and country. The struct join key lets null countries match."""
    feed_counts, message_counts = (
        log.groupBy("event_date", "country")
        .count()
        .select(struct("event_date", "country").alias("key"), "count")
        for log in read_logs(spark, data_dir)
    )
    joined = feed_counts.toDF("key", "feed_rows").join(
        message_counts.toDF("key", "message_rows"), "key", how
    )
    return joined.select("key.*", "feed_rows", "message_rows")


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's row count per day and country, or null where only the other service has rows."""
    return _join_daily_country_counts(spark, data_dir, "full")


def messaging_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of message rows to feed rows for each day and country with activity in both services."""
    counts = _join_daily_country_counts(spark, data_dir, "inner")
    return counts.withColumn("intensity", col("message_rows") / col("feed_rows"))


def platform_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot view counts per day and country into one column per platform plus ``other``, filling nulls with 0."""
    platform = when(col("os").isin(*PLATFORMS), lower("os")).otherwise("other")
    views = (
        FEED.read(spark, data_dir).filter(is_view()).withColumn("platform", platform)
    )
    pivoted = views.groupBy("event_date", "country").pivot(
        "platform", [*map(str.lower, PLATFORMS), "other"]
    )
    return pivoted.count().fillna(0)


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per experiment group over the full log, to check that the groups are balanced."""
    return (
        FEED.read(spark, data_dir)
        .groupBy("exp_group")
        .agg(count_distinct("user_id").alias("users"))
    )


def country_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global CTR and mean user CTR per country. They diverge when a few users account for most views."""
    user_totals = (
        FEED.read(spark, data_dir).groupBy("country", "user_id").agg(*views_and_likes())
    )
    return user_totals.groupBy("country").agg(
        try_divide(total("likes"), total("views")).alias("global_ctr"),
        avg(ctr()).alias("mean_ctr"),
    )


def age_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, likes and CTR per gender and age, with CTR as a percentage rounded to two decimal places."""
    segment_totals = (
        FEED.read(spark, data_dir).groupBy("gender", "age").agg(*views_and_likes())
    )
    return segment_totals.withColumn("ctr", round_half_even(ctr() * 100, 2))


def post_ctr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewed posts per CTR bin, rounding CTR down to a multiple of 0.01."""
    post_totals = (
        FEED.read(spark, data_dir)
        .dropna(subset=["post_id"])
        .groupBy("post_id")
        .agg(*views_and_likes())
    )
    by_ctr_bin = post_totals.filter(col("views") > 0).groupBy(
        (floor_steps(ctr(), 2) / 100).alias("ctr")
    )
    return by_ctr_bin.agg(count("*").alias("posts"))


def views_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, population variance and sample standard deviation of views per user by traffic source."""
    user_totals = (
        FEED.read(spark, data_dir).groupBy("source", "user_id").agg(*views_and_likes())
    )
    return user_totals.groupBy("source").agg(
        avg("views").alias("mean_views"),
        var_pop("views").alias("var_views"),
        stddev_samp("views").alias("std_views"),
    )


def active_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by number of active days."""
    by_user = app_events(*read_logs(spark, data_dir)).groupBy("user_id")
    active_days = by_user.agg(count_distinct("event_date").alias("active_days"))
    return active_days.groupBy("active_days").agg(count("*").alias("users"))


def recency_distribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count users by days since their last activity, as of ``run_date``. Later rows are not read."""
    by_user = app_events(
        *read_logs(spark, data_dir, between_days(None, run_date))
    ).groupBy("user_id")
    recency = by_user.agg(
        datediff(lit(run_date), F.max("event_date")).alias("days_ago")
    )
    return recency.groupBy("days_ago").agg(count("*").alias("users"))


def country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of daily events across both services."""
    counts = (
        app_events(*read_logs(spark, data_dir))
        .groupBy("event_date", "country")
        .agg(count("*").alias("events"))
    )
    return counts.withColumn(
        "share", col("events") / F.sum("events").over(Window.partitionBy("event_date"))
    )


def viewer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed users sorted by views descending, then likes descending, then user ID."""
    return build_user_pool(FEED.read(spark, data_dir)).orderBy(
        desc("views"), desc("likes"), "user_id"
    )
