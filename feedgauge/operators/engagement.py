"""Daily feed engagement metrics and the view, like, message funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from feedgauge.functions.columns import round_half_even, totals
from feedgauge.functions.events import ctr, views_and_likes
from feedgauge.operators.events import aggregate_counts


def feed_days(feed: DataFrame) -> DataFrame:
    """Compute DAU, views and likes per day."""
    return feed.groupBy("event_date").agg(
        count_distinct("user_id").alias("dau"), *views_and_likes()
    )


def feed_kpis(feed: DataFrame) -> DataFrame:
    """Return :func:`feed_days` with ``ctr`` as a percentage, rounded to two decimal places for reporting."""
    return feed_days(feed).withColumn("ctr", round_half_even(ctr() * 100, 2))


def daily_user_engagement(feed: DataFrame) -> DataFrame:
    """Count views and likes per day and user."""
    return feed.groupBy("event_date", "user_id").agg(*views_and_likes())


def post_days(feed: DataFrame) -> DataFrame:
    """Count views and likes per day and post. Rows with a null ``post_id`` form their own group."""
    return feed.groupBy("event_date", "post_id").agg(*views_and_likes())


def likes_per_post(daily_post_counts: DataFrame) -> DataFrame:
    """Compute daily likes per viewed post from the output of :func:`post_days`."""
    viewed_post_count = count(when(col("views") > 0, col("post_id")))
    daily_totals = daily_post_counts.groupBy("event_date").agg(
        *totals("likes"), viewed_post_count.alias("posts_seen")
    )
    return daily_totals.withColumn("likes_per_post", try_divide("likes", "posts_seen"))


def funnel(events: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute views, likes, messages and conversion rates for each day and segment active in both services.

    The rates compare event volumes rather than tracking the same users, so they may exceed 1.
    Segments with null values are excluded.
    """
    segment_counts = aggregate_counts(events, "event_date", *segment_cols).dropna(
        subset=list(segment_cols)
    )
    return segment_counts.filter(
        (col("feed_rows") > 0) & (col("message_rows") > 0)
    ).select(
        "event_date",
        *segment_cols,
        "views",
        "likes",
        col("messages").alias("count_letter"),
        ctr().alias("ctr"),
        try_divide("messages", "likes").alias("cr"),
    )
