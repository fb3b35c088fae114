"""Ingestion jobs that validate raw events, partition them by date and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from feedgauge.functions.dates import (
    between_days,
    timestamp_literal,
    utc_midnight,
    utc_date,
)
from feedgauge.functions.events import is_delivered, is_like, is_view
from feedgauge.session import materialize, resolve_output_dir, run_concurrently
from feedgauge.sources import exports
from feedgauge.sources.sinks import DailyTable, OutputTable, JobCheckpoint
from feedgauge.sources.tables import FEED, FEED_EXPORTS, MESSAGES

ARRIVAL_CUTOFFS = (date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1))


def feed_log_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load feed views and likes by date, quarantine all other rows, and return a load summary.

    ``first_day`` and ``last_day`` limit the dates that are read and overwritten; the default is a full reload.
    """
    feed = FEED.read(spark, data_dir, between_days(first_day, last_day))
    output = resolve_output_dir(spark, output, "feed-load")
    is_valid = is_view() | is_like()
    status = when(col("action").isNull(), "missing_action").otherwise("unknown_action")
    rejected = feed.filter(~is_valid).withColumn("status", status)
    table = DailyTable(spark, f"{output}/feed_events", feed.schema, sort_by=["time"])
    quarantine = DailyTable(spark, f"{output}/feed_quarantine", rejected.schema)
    event_date = col("event_date")
    in_range = event_date.between(first_day or event_date, last_day or event_date)
    run_concurrently(
        spark,
        lambda: table.replace_where(feed.filter(is_valid), in_range),
        lambda: quarantine.replace_where(rejected, in_range),
    )
    written = (
        table.read()
        .withColumn("status", lit("loaded"))
        .unionByName(quarantine.read())
        .filter(in_range)
    )
    return written.groupBy("event_date", "status").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def message_log_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = ARRIVAL_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load messages by event date, in arrival-time batches split at UTC midnight of each cutoff.

    Each batch has its own partition under each event date, so late-arriving rows are added without
    rewriting the whole date, and reloading a batch overwrites its rows. Failed sends are quarantined.
    A batch is checkpointed with its bounds and row count, and is reloaded only if either changes,
    e.g. after a new cutoff or a late-arriving file. All pending batches share one pass over the log.
    """
    messages = MESSAGES.read(spark, data_dir)
    output = resolve_output_dir(spark, output, "message-load")
    cutoffs = sorted(cutoffs)
    cutoff_flags = (
        (col("received_at") >= timestamp_literal(utc_midnight(day))).cast("int")
        for day in cutoffs
    )
    batched_messages = messages.withColumn("load_no", sum(cutoff_flags, lit(1)))
    schema = batched_messages.schema
    table = OutputTable(
        spark,
        f"{output}/message_events",
        schema,
        ["event_date", "load_no"],
        sort_by=["time"],
    )
    quarantine = OutputTable(spark, f"{output}/message_quarantine", schema, ["load_no"])

    row_counts = dict(batched_messages.groupBy("load_no").count().collect())
    bounds = [None, *cutoffs, None]
    batch_keys = {
        n: f"{n}: {bounds[n - 1]} to {bounds[n]}, {row_counts.get(n, 0)} rows"
        for n in range(1, len(bounds))
    }
    checkpoint = JobCheckpoint(spark, output, "message_increments")
    completed_keys = checkpoint.retain(batch_keys.values())
    if pending_batches := [
        load_no for load_no, key in batch_keys.items() if key not in completed_keys
    ]:
        # Also clear higher-numbered batches left by a previous run with more cutoffs.
        is_stale = col("load_no").isin(pending_batches) | (
            col("load_no") > len(batch_keys)
        )
        pending_rows = batched_messages.filter(is_stale)
        if start := bounds[pending_batches[0] - 1]:
            pending_rows = pending_rows.filter(
                col("received_at") >= timestamp_literal(utc_midnight(start))
            )
        run_concurrently(
            spark,
            lambda: table.replace_where(pending_rows.filter(is_delivered()), is_stale),
            lambda: quarantine.replace_where(
                pending_rows.filter(~is_delivered()), is_stale
            ),
        )
        for load_no in pending_batches:
            checkpoint.record([batch_keys[load_no]])
    return (
        table.read()
        .union(quarantine.read())
        .groupBy("load_no", "event_date")
        .agg(
            count_if(is_delivered()).alias("loaded_rows"),
            count_if(~is_delivered()).alias("rejected_rows"),
            count_distinct(when(is_delivered(), col("user_id"))).alias("senders"),
        )
    )


def feed_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse feed exports, append valid lines to a date-partitioned table, and quarantine the rest with a reason.

    The load is idempotent: lines already in the target table are skipped. Returns every
    distinct input line with its validation status.
    """
    output = resolve_output_dir(spark, output, "export-ingest")
    parsed = exports.parse_lines(FEED_EXPORTS.read(spark, data_dir).distinct())
    is_valid = col("status") == "ok"
    lines = materialize(parsed.withColumn("raw_line", when(~is_valid, col("raw_line"))))
    events = (
        lines.filter(is_valid)
        .drop("raw_line", "status")
        .withColumn("event_date", utc_date("time"))
    )
    rejected = lines.filter(~is_valid).select(*exports.LINE_KEY, "raw_line", "status")
    table = DailyTable(
        spark, f"{output}/export_events", events.schema, sort_by=exports.LINE_KEY
    )
    quarantine = OutputTable(
        spark, f"{output}/export_quarantine", rejected.schema, ["status"]
    )
    run_concurrently(
        spark,
        lambda: table.append_new(events, exports.LINE_KEY),
        lambda: quarantine.append_new(rejected, exports.LINE_KEY),
    )
    return lines.drop("raw_line")
