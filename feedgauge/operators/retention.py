"""Retention and lifecycle metrics. A user's first active day is used as a proxy for the registration date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    first,
    lag,
)

from feedgauge.functions.columns import explode_rows, total, totals
from feedgauge.functions.dates import period_start
from feedgauge.session import materialize


def cohorts(events: DataFrame) -> DataFrame:
    """Compute active users, cohort size and retention rate per daily cohort and days since first activity."""
    visits = events.select("user_id", "event_date").distinct()
    with_cohort = visits.withColumn(
        "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
    )
    counts = with_cohort.groupBy(
        "cohort_date", datediff("event_date", "cohort_date").alias("days_since")
    ).agg(count("*").alias("users"))
    # Every user is active on day 0, so the maximum count is the cohort size.
    with_size = counts.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy("cohort_date"))
    )
    return with_size.withColumn("retention", col("users") / col("cohort_size"))


def compute_retention_by_source(
    events: DataFrame, milestones: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute retention on each milestone day, per weekly cohort and the source of the user's first event.

    A user is eligible for a milestone only once the logs cover it, to avoid understating recent cohorts.
    """
    visits = events.groupBy("user_id", "event_date", "source").agg(
        F.min("time").alias("time")
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "time", asc_nulls_last("source")
    )
    with_cohort = visits.select(
        "user_id",
        "event_date",
        first("event_date").over(user_window).alias("first_date"),
        first("source").over(user_window).alias("source"),
    ).distinct()
    days_since_first = datediff("event_date", "first_date")
    counts = materialize(
        with_cohort.groupBy("first_date", "source").agg(
            F.max("event_date").alias("last_date"),
            count_if(days_since_first == 0).alias("eligible"),
            *[
                count_if(days_since_first == days).alias(f"day_{days}")
                for days in milestones
            ],
        )
    )
    latest_date = counts.select(F.max("last_date")).scalar()
    return (
        counts.select(
            "*",
            explode_rows(
                {"days_since": days, "retained": col(f"day_{days}")}
                for days in milestones
            ),
        )
        .filter(date_add("first_date", col("days_since")) <= latest_date)
        .groupBy(
            period_start("first_date", "week").alias("cohort_week"),
            "source",
            "days_since",
        )
        .agg(*totals("eligible", "retained"))
        .withColumn("retention", col("retained") / col("eligible"))
    )


def weekly_lifecycle(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and churned users per week, from the first to the last active week."""
    visits = events.select(
        "user_id", period_start("event_date", "week").alias("week")
    ).distinct()
    gap_days = datediff(
        "week", lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    )
    gap_counts = materialize(
        visits.select("week", gap_days.alias("pause")).groupBy("week", "pause").count()
    )
    calendar = gap_counts.agg(
        expr("sequence(min(week), max(week), INTERVAL 7 DAYS)").alias("weeks")
    )
    # Each week's counts are also shifted forward one week, as the baseline for that week's churn.
    weekly_counts = gap_counts.select(
        "week", "pause", col("count").alias("active")
    ).unionByName(
        gap_counts.select(
            date_add("week", 7).alias("week"), col("count").alias("active_before")
        ),
        allowMissingColumns=True,
    )
    retained = total("active", col("pause") == 7)
    return (
        calendar.select(explode("weeks").alias("week"))
        .join(weekly_counts, "week", "left")
        .groupBy(col("week").alias("week_start"))
        .agg(
            total("active").alias("active_users"),
            total("active", col("pause").isNull()).alias("new_users"),
            retained.alias("retained_users"),
            total("active", col("pause") > 7).alias("returned_users"),
            (total("active_before") - retained).alias("gone_users"),
        )
    )
