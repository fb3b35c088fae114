"""Ordered conversion funnel from view to like to message, per user within a single day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from feedgauge.functions.columns import total
from feedgauge.functions.events import is_delivered, is_like, is_view
from feedgauge.operators.ranking import add_cumulative_weights, interpolated_quantile
from feedgauge.session import materialize

_USER_DAY_KEYS = ["event_date", "user_id"]


def _join_next_step(
    previous_step: DataFrame, events: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Find each user's first same-day event at or after their previous step, with the elapsed ``seconds``.

    Each event joins to at most one materialized row, so skewed users can be partially aggregated across tasks.
    """
    candidates = (
        events.select(*_USER_DAY_KEYS, "time")
        .join(previous_step, _USER_DAY_KEYS)
        .filter(col("time") >= col("reached_at"))
    )
    elapsed = F.min(unix_micros("time") - unix_micros("reached_at")) / 1e6
    return materialize(
        candidates.groupBy(*_USER_DAY_KEYS, *by).agg(
            elapsed.alias("seconds"), F.min("time").alias("reached_at")
        )
    )


def ordered_funnel(
    feed: DataFrame, messages: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each step's user count and median time to convert, per day and segment of the user's first view."""
    first_views = (
        feed.filter(is_view())
        .groupBy(*_USER_DAY_KEYS)
        .agg(F.min(struct("time", *by)).alias("first"))
    )
    viewers = materialize(
        first_views.select(*_USER_DAY_KEYS, "first.*").withColumnRenamed(
            "time", "reached_at"
        )
    )
    likers = _join_next_step(viewers, feed.filter(is_like()), by)
    senders = _join_next_step(likers, messages.filter(is_delivered()), by)

    segment_keys = ["event_date", *by]
    step = col("step")
    steps = (
        viewers.withColumns({"step": lit("viewers"), "seconds": lit(0.0)})
        .unionByName(likers.withColumn("step", lit("likers")))
        .unionByName(senders.withColumn("step", lit("senders")))
    )
    duration_cols = {"likers": "seconds_to_like", "senders": "seconds_to_message"}
    return (
        add_cumulative_weights(
            steps.groupBy(*segment_keys, "step", "seconds").count(),
            [*segment_keys, "step"],
            "seconds",
            "count",
        )
        .groupBy(*segment_keys, "step")
        .agg(
            F.sum("count").alias("users"),
            interpolated_quantile(0.5, "seconds", "count").alias("median"),
        )
        .groupBy(*segment_keys)
        .agg(
            *[
                total("users", step == name).alias(name)
                for name in ("viewers", *duration_cols)
            ],
            *[
                F.max(when(step == name, col("median"))).alias(column)
                for name, column in duration_cols.items()
            ],
        )
    )
