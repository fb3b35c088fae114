"""Jobs that build the audience dashboard tables, individually or in a single refresh."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import before_day
from feedgauge.operators import audience, messaging, retention
from feedgauge.operators.events import app_events, message_events, aggregate_counts
from feedgauge.plans.defaults import RUN_DATE
from feedgauge.session import cached, resolve_output_dir, run_concurrently, spread
from feedgauge.sources.sinks import materialize_table
from feedgauge.sources.tables import MESSAGES, read_logs


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Overwrite every dashboard table using data before ``run_date``, and return the headline metrics.

    The logs are pre-aggregated once by user, day and filter columns, then repartitioned by user. Per-user
    grouping and sorting therefore run within partitions, and each table shuffles only its own aggregates.
    """
    output = resolve_output_dir(spark, output, "dashboard")
    feed, messages = read_logs(spark, data_dir, before_day(run_date))
    builders = {
        "headline_figures": partial(
            audience.headline_figures, last_day=run_date - timedelta(days=1)
        ),
        "active_users": audience.active_users,
        "daily_users_by_service": audience.users_by_service,
        "same_day_sender_share": audience.same_day_sender_share,
        "message_volume": messaging.message_volume,
        "top_senders": lambda user_days: messaging.top_senders(
            messages, tallies=user_days
        ),
        "retention_cohorts": retention.cohorts,
        "weekly_lifecycle": retention.weekly_lifecycle,
    }

    def rebuild_table(name: str, user_days: DataFrame) -> DataFrame:
        return materialize_table(builders[name](user_days), output, name)

    daily_counts = aggregate_counts(
        app_events(feed, messages), "event_date", "user_id", *audience.FILTER_COLUMNS
    )
    with cached(spread(daily_counts, "user_id")) as cached_counts:
        headline, *_ = run_concurrently(
            spark, *[partial(rebuild_table, name, cached_counts) for name in builders]
        )
    return headline


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as feed-only, messenger-only or a user of both services."""
    return audience.user_segments(app_events(*read_logs(spark, data_dir)))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and MAU for every combination of the gender, os and country filters."""
    return audience.active_users(app_events(*read_logs(spark, data_dir)))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU and rolling 7-day and 30-day active users."""
    return audience.rolling_active_users(app_events(*read_logs(spark, data_dir)))


def daily_users_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed, the messenger, only one service and both services."""
    return audience.users_by_service(app_events(*read_logs(spark, data_dir)))


def same_day_sender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's feed viewers who also sent a message that day."""
    return audience.same_day_sender_share(app_events(*read_logs(spark, data_dir)))


def message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day, week and month, with period-over-period growth."""
    return messaging.message_volume(message_events(MESSAGES.read(spark, data_dir)))


def top_senders(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the users who sent the most messages."""
    return messaging.top_senders(MESSAGES.read(spark, data_dir), limit)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention of each daily cohort for the retention heat map."""
    return retention.cohorts(app_events(*read_logs(spark, data_dir)))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1, day-7 and day-30 retention per traffic source and weekly cohort."""
    return retention.compute_retention_by_source(
        app_events(*read_logs(spark, data_dir))
    )


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return retention.weekly_lifecycle(app_events(*read_logs(spark, data_dir)))
