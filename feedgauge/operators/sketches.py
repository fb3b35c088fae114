"""Approximate distinct user counts from mergeable sketches, which shuffle kilobytes instead of every user ID.

Theta sketches give the same estimate in any row order and support intersection. Stored summaries use
HyperLogLog, which is a sixteenth of the size. As configured, both have a standard error of about 0.8%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from feedgauge.functions.columns import explode_rows, totals
from feedgauge.functions.dates import explode_periods, period_start
from feedgauge.functions.events import ctr
from feedgauge.operators.engagement import daily_user_engagement

LOG2_ENTRIES = 14


def _user_theta_sketch(condition: Column | None = None) -> Column:
    user_id = col("user_id") if condition is None else when(condition, col("user_id"))
    return theta_sketch_agg(user_id, LOG2_ENTRIES)


def estimate_daily_users(feed: DataFrame) -> DataFrame:
    """Return the approximate distinct user count and exact action count per day."""
    return feed.groupBy("event_date").agg(
        theta_sketch_estimate(_user_theta_sketch()).alias("dau"),
        count("action").alias("actions"),
    )


def estimate_monthly_overlap(events: DataFrame) -> DataFrame:
    """Estimate monthly distinct users of the feed, the messenger, either service and both services."""
    monthly_sketches = events.groupBy(
        period_start("event_date", "month").alias("month_start")
    ).agg(
        _user_theta_sketch(col("feed_rows") > 0).alias("feed"),
        _user_theta_sketch(col("message_rows") > 0).alias("messenger"),
    )
    feed_users = theta_sketch_estimate("feed")
    message_users = theta_sketch_estimate("messenger")
    overlap = theta_sketch_estimate(theta_intersection("feed", "messenger"))
    return monthly_sketches.select(
        "month_start",
        feed_users.alias("feed_users"),
        message_users.alias("message_users"),
        theta_sketch_estimate(theta_union("feed", "messenger", LOG2_ENTRIES)).alias(
            "all_users"
        ),
        least(overlap, feed_users, message_users).alias("both_services"),
    )


def daily_summaries(events: DataFrame) -> DataFrame:
    """Build a bounded-size summary per day and country: the exact row count and an HLL sketch of user IDs."""
    return events.groupBy("event_date", "country").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("user_id", LOG2_ENTRIES).alias("user_sketch"),
    )


def roll_up(
    summaries: DataFrame, grains: Sequence[str] = ("week", "month", "all")
) -> DataFrame:
    """Merge :func:`daily_summaries` into coarser time grains, per country and across all countries."""
    scopes = [
        {"all_countries": False, "country": col("country")},
        {"all_countries": True, "country": None},
    ]
    return (
        summaries.select("*", explode_periods("event_date", grains))
        .select(
            "grain", "period_start", explode_rows(scopes), "row_count", "user_sketch"
        )
        .groupBy("grain", "period_start", "all_countries", "country")
        .agg(
            *totals("row_count"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
        )
    )


def estimate_daily_ctr_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Estimate daily quantiles of user CTR. Each is an observed value with a rank error of at most 0.1%."""
    viewers = daily_user_engagement(feed).filter(col("views") > 0)
    daily = viewers.groupBy("event_date").agg(
        count("*").alias("users"),
        percentile_approx(ctr(), [p / 100 for p in percentiles], 1000).alias("values"),
    )
    quantiles = explode_rows(
        {"percentile": p, "ctr": col("values")[i]} for i, p in enumerate(percentiles)
    )
    return daily.select("*", quantiles).select(
        "event_date", "percentile", "users", "ctr"
    )
