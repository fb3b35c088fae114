"""Jobs that load, backfill and audit the daily metrics table and build its upstream per-user tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.functions.dates import before_day, between_days, date_range, on_days
from feedgauge.operators import activity, reconciliation
from feedgauge.operators.events import app_events, feed_events, message_events
from feedgauge.plans.defaults import RUN_DATE
from feedgauge.session import distinct_values, materialize, resolve_output_dir
from feedgauge.sources.sinks import (
    DailyTable,
    WriteDistribution,
    JobCheckpoint,
    open_metrics_table,
    materialize_table,
)
from feedgauge.sources.tables import FEED, MESSAGES, USER_METRICS, read_logs

_YESTERDAY = RUN_DATE - timedelta(days=1)


def _load_days(table: DailyTable, events: DataFrame, days: Collection[date]) -> None:
    table.replace_days(activity.daily_slices(events.filter(on_days(days))), days)


def _list_backfill_days(
    events: DataFrame, table: DailyTable, last_day: date
) -> list[date]:
    """List only days with logged or stored rows, so that one bad timestamp cannot add decades of empty days."""
    log_days = distinct_values(events, "event_date")
    return sorted(
        {
            *log_days,
            *(
                day
                for day in table.days()
                if log_days and log_days[0] <= day <= last_day
            ),
        }
    )


def _prepare_metrics_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> DailyTable:
    table = open_metrics_table(spark, resolve_output_dir(spark, target, "metrics"))
    if not table.has_data():
        table.append(USER_METRICS.read(spark, data_dir))
    return table


def daily_etl(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load yesterday's activity, sliced by os, gender and age, into the metrics table at ``target``.

    The whole partition is overwritten, so retries are idempotent. Returns the day's stored rows.
    """
    days = [run_date - timedelta(days=1)]
    events = app_events(*read_logs(spark, data_dir, on_days(days)))
    table = open_metrics_table(spark, resolve_output_dir(spark, target, "metrics"))
    _load_days(table, events, days)
    return table.read_partitions(days)


def etl_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date = _YESTERDAY,
    target: str | None = None,
    days_per_step: int = 60,
    backfill_id: str = "backfill",
) -> DataFrame:
    """Backfill the metrics table from ``first_day`` (the start of the logs by default) to ``last_day``.

    Days are loaded in batches and checkpointed once written, so an interrupted run resumes with the remaining
    days. To reprocess completed days, pass a new ``backfill_id``. Returns the range's stored rows.
    """
    if days_per_step < 1:
        raise ValueError("a step must load at least one day")
    events = app_events(*read_logs(spark, data_dir, between_days(first_day, last_day)))
    table = open_metrics_table(spark, resolve_output_dir(spark, target, "metrics"))
    checkpoint = JobCheckpoint(spark, table.path, backfill_id)
    days = (
        date_range(first_day, last_day)
        if first_day
        else _list_backfill_days(events, table, last_day)
    )
    completed_days = checkpoint.finished()
    pending_days = [day for day in days if str(day) not in completed_days]
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        _load_days(table, events, batch_days)
        checkpoint.record(batch_days)
    return table.read_partitions(days)


def metrics_table_upsert(
    spark: SparkSession,
    data_dir: str,
    first_day: date = _YESTERDAY - timedelta(days=6),
    last_day: date = _YESTERDAY,
    target: str | None = None,
) -> DataFrame:
    """Reload a date range into the metrics table and return the whole table.

    An empty ``target`` is seeded from the table in ``data_dir``, which is never modified. All existing
    rows in the range are removed, even for days with no log data.
    """
    events = app_events(*read_logs(spark, data_dir, between_days(first_day, last_day)))
    table = _prepare_metrics_table(spark, data_dir, target)
    _load_days(table, events, date_range(first_day, last_day))
    return table.read()


def metrics_table_fill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load the days before ``run_date`` that are missing from the metrics table and return the whole table.

    Existing days are left unchanged. An empty ``target`` is seeded from the table in ``data_dir``.
    """
    events = app_events(*read_logs(spark, data_dir, before_day(run_date)))
    table = _prepare_metrics_table(spark, data_dir, target)
    log_days, stored_days = (
        set(distinct_values(df, "event_date")) for df in (events, table.read())
    )
    _load_days(table, events, log_days - stored_days)
    return table.read()


def metrics_table_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Run the daily load, register its table in the catalog as ``name`` if absent, and read it by name."""
    target = resolve_output_dir(spark, target, "metrics")
    name = name or f"{USER_METRICS.name}_{uuid.uuid4().hex}"
    daily_etl(spark, data_dir, run_date, target)
    open_metrics_table(spark, target).register(name)
    return spark.table(name).select(*USER_METRICS.schema.names)


def late_day_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload only the days with late-arriving data missed by the daily load, and return a summary of the changes.

    Each restated day is checkpointed with its counts, and later runs skip it until those counts change.
    """
    events = app_events(*read_logs(spark, data_dir))
    late_summary = materialize(reconciliation.find_days_with_late_data(events))
    table = open_metrics_table(spark, resolve_output_dir(spark, target, "metrics"))
    checkpoint_keys = {
        row.event_date: ", ".join(map(str, row)) for row in late_summary.collect()
    }
    checkpoint = JobCheckpoint(spark, table.path, "restatement")
    completed_keys = checkpoint.retain(checkpoint_keys.values())
    if pending_days := [
        day for day, key in checkpoint_keys.items() if key not in completed_keys
    ]:
        _load_days(table, events, pending_days)
        checkpoint.record(checkpoint_keys[day] for day in pending_days)
    return late_summary


def metrics_table_audit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile the stored metrics table against the logs to find missing, duplicated or stale days."""
    metrics = USER_METRICS.read(spark, data_dir).filter(col("event_date") < run_date)
    return reconciliation.reconcile_daily_totals(
        metrics, app_events(*read_logs(spark, data_dir, before_day(run_date)))
    )


def user_activity_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each user's combined daily feed and messenger activity, partitioned by date."""
    profiles = activity.user_activity(app_events(*read_logs(spark, data_dir)))
    return materialize_table(
        profiles,
        resolve_output_dir(spark, output, "activity"),
        "user_activity_daily",
        ["event_date"],
    )


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per day, user, os, gender and age."""
    return activity.feed_profiles(feed_events(FEED.read(spark, data_dir)))


def user_messages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received messages and contacts per day and user, including receive-only users."""
    return activity.user_messages(MESSAGES.read(spark, data_dir))


def receiver_slices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate received messages per day by the receiver's os, gender and age, including receive-only users.

    The daily load counts received messages only for users who also sent a message. This job enriches every
    receiver with the attributes of their latest event. It overwrites the given days (all by default) in the
    ``receivers_daily`` and ``receiver_slices`` tables under ``target``, and returns those days' slices.
    """
    target = resolve_output_dir(spark, target, "receivers")
    events = app_events(*read_logs(spark, data_dir, between_days(None, last_day)))
    event_date = col("event_date")
    date_filter = event_date.between(first_day or event_date, last_day or event_date)

    def overwrite_days(
        df: DataFrame, name: str, layout: WriteDistribution
    ) -> DataFrame:
        table = DailyTable(spark, f"{target}/{name}", df.schema, layout=layout)
        table.replace_where(materialize(df), date_filter)
        return table.read().filter(date_filter)

    profiles = activity.receiver_profiles(
        events.filter(between_days(first_day, None)), events
    )
    stored_profiles = overwrite_days(
        profiles, "receivers_daily", WriteDistribution.BALANCED
    )
    return overwrite_days(
        activity.receiver_slices(stored_profiles),
        "receiver_slices",
        WriteDistribution.FILE_PER_PARTITION,
    )


def sender_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received messages and contacts per day, sender, os, gender and age."""
    return activity.sender_profiles(message_events(MESSAGES.read(spark, data_dir)))


def dimension_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics table's rows for every logged day, including the last partial day, without writing them."""
    return activity.daily_slices(app_events(*read_logs(spark, data_dir)))
