"""Message volume and top sender metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count_distinct,
    date_sub,
    desc,
    lag,
    lit,
    when,
)

from feedgauge.functions.dates import explode_periods
from feedgauge.functions.events import is_delivered
from feedgauge.operators.events import aggregate_counts
from feedgauge.operators.joins import broadcast_if_within_limit
from feedgauge.operators.ranking import top
from feedgauge.session import spread


def message_volume(events: DataFrame) -> DataFrame:
    """Count delivered messages and distinct senders per day, week and month, with period-over-period growth."""
    daily_counts = aggregate_counts(
        events.filter(col("messages") > 0), "event_date", "user_id"
    )
    # Repartition by user before exploding to avoid shuffling the expanded rows.
    period_totals = (
        spread(daily_counts, "user_id")
        .select("user_id", "messages", explode_periods("event_date"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("user_id").alias("senders"),
        )
    )
    window = Window.partitionBy("grain").orderBy("period_start")
    previous_end = date_sub("period_start", 1)
    previous_start = when(col("grain") == "day", previous_end).otherwise(
        call_function("trunc", previous_end, col("grain"))
    )
    previous_messages = when(
        lag("period_start").over(window) == previous_start, lag("messages").over(window)
    )
    return period_totals.withColumn("growth", col("messages") / previous_messages - 1)


def top_senders(
    messages: DataFrame, limit: int = 100, tallies: DataFrame | None = None
) -> DataFrame:
    """Return the top ``limit`` users by delivered messages, breaking ties by ascending ``user_id``.

    If provided, ``tallies`` supplies pre-aggregated ``messages`` counts by ``user_id`` for the ranking.
    The expensive distinct counts are computed only for the top users.
    """
    delivered = messages.filter(is_delivered())
    partial_counts = (
        delivered.withColumn("messages", lit(1))
        if tallies is None
        else tallies.filter(col("messages") > 0)
    )
    user_counts = partial_counts.groupBy("user_id").agg(
        F.sum("messages").alias("messages")
    )
    top_users = top(user_counts, [desc("messages"), asc("user_id")], limit)
    return (
        delivered.join(broadcast_if_within_limit(top_users, limit), "user_id")
        .groupBy("place", "user_id", "messages")
        .agg(
            count_distinct("receiver_id").alias("receivers"),
            count_distinct("event_date").alias("active_days"),
        )
    )
