"""Jobs that compute low-cost approximations of audience metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import between_days
from feedgauge.operators import sketches
from feedgauge.operators.events import app_events
from feedgauge.session import resolve_output_dir
from feedgauge.sources.sinks import DailyTable, WriteDistribution
from feedgauge.sources.tables import FEED, read_logs


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily feed users with exact action counts."""
    return sketches.estimate_daily_users(FEED.read(spark, data_dir))


def approx_active_user_rollup(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate weekly, monthly and all-time users per country from stored daily sketches.

    Only the partitions from ``first_day`` to ``last_day`` (all by default) are recomputed from the logs.
    The result covers every stored day.
    """
    daily_sketches = sketches.daily_summaries(
        app_events(*read_logs(spark, data_dir, between_days(first_day, last_day)))
    )
    path = f"{resolve_output_dir(spark, output, 'summaries')}/daily_summaries"
    table = DailyTable(
        spark, path, daily_sketches.schema, layout=WriteDistribution.FILE_PER_PARTITION
    )
    table.replace_partitions(daily_sketches)
    return sketches.roll_up(table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly users of each service and their overlap."""
    return sketches.estimate_monthly_overlap(app_events(*read_logs(spark, data_dir)))


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily quartiles and 90th percentile of user CTR."""
    return sketches.estimate_daily_ctr_quantiles(FEED.read(spark, data_dir))
