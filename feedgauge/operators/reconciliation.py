"""Reconciliation of the metrics table against its source logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, struct, when

from feedgauge.functions.columns import explode_rows, total
from feedgauge.functions.dates import add_seconds, day_start
from feedgauge.operators.activity import DIMENSIONS
from feedgauge.operators.events import aggregate_counts

# Each day's data is loaded at 16:00 the following day.
LOAD_DELAY = timedelta(days=1, hours=16)

_COMPARED_METRICS = ("views", "likes", "messages")


def find_days_with_late_data(
    events: DataFrame, load_delay: timedelta = LOAD_DELAY
) -> DataFrame:
    """Return days with late-arriving rows: their counts, affected users, and totals before and after arrival."""
    is_late = col("received_at") >= add_seconds(
        day_start("event_date"), int(load_delay.total_seconds())
    )
    filters = {"before": ~is_late, "after": None}
    daily_totals = events.groupBy("event_date").agg(
        *[
            total(name, is_late).alias(f"missed_{name}")
            for name in ("feed_rows", "message_rows")
        ],
        count_distinct(when(is_late, col("user_id"))).alias("affected_users"),
        *[
            total(name, cond).alias(f"{name}_{label}")
            for name in _COMPARED_METRICS
            for label, cond in filters.items()
        ],
    )
    return daily_totals.filter(col("affected_users") > 0)


def reconcile_daily_totals(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Compare stored totals with log totals per day and dimension, and assign a status.

    The status is the first match among ``missing``, ``repeated``, ``no_log``, ``mismatch`` and ``ok``.
    """
    stored_daily = stored.groupBy("event_date", "dimension").agg(
        count("*").alias("stored_rows"),
        count_distinct(struct("dimension_value")).alias("stored_slices"),
        F.sum("views").alias("stored_views"),
        F.sum("likes").alias("stored_likes"),
        F.sum("messages_sent").alias("stored_messages"),
    )
    log_daily = aggregate_counts(
        events.unionByName(stored.select("event_date"), allowMissingColumns=True),
        "event_date",
    )
    expected = log_daily.select(
        "event_date",
        explode_rows({"dimension": dimension} for dimension in DIMENSIONS),
        (col("feed_rows") + col("message_rows")).alias("log_rows"),
        *[col(name).alias(f"log_{name}") for name in _COMPARED_METRICS],
    )
    stored_cols, log_cols = (
        [f"{prefix}_{name}" for name in _COMPARED_METRICS]
        for prefix in ("stored", "log")
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("stored_rows") > col("stored_slices"), "repeated")
        .when(col("log_rows") == 0, "no_log")
        .when(array(*stored_cols) != array(*log_cols), "mismatch")
        .otherwise("ok")
    )
    joined = expected.join(stored_daily, ["event_date", "dimension"], "left").fillna(0)
    return joined.select(*stored_daily.columns, *log_cols, status.alias("status"))
