"""Daily activity per user, and the os, gender and age slices of the metrics table.

Attributes are recorded per row, not per user, so the grain is a *profile*: a combination of date, user,
os, gender and age. Null attributes are treated as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from feedgauge.functions.columns import unpivot_dimensions, explode_rows, total, totals
from feedgauge.functions.events import is_delivered
from feedgauge.operators.events import FEED_SERVICE, MESSENGER_SERVICE

DIMENSIONS = ("os", "gender", "age")
PROFILE_KEYS = ("event_date", "user_id", *DIMENSIONS)
MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
SLICE_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def feed_profiles(events: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """Sum feed views and likes per profile."""
    return (
        events.filter(col("service") == FEED_SERVICE)
        .groupBy(*keys)
        .agg(*totals("views", "likes"))
    )


def sender_profiles(events: DataFrame) -> DataFrame:
    """Return sent totals per messenger profile, joined with the user's received totals for that day."""
    messages = events.filter(col("service") == MESSENGER_SERVICE)
    sent = messages.groupBy(*PROFILE_KEYS).agg(
        total("messages").alias("messages_sent"),
        count_distinct("receiver_id").alias("users_sent"),
    )
    received = (
        messages.filter(is_delivered())
        .groupBy("event_date", "receiver_id")
        .agg(
            total("messages").alias("messages_received"),
            count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )
    return sent.join(received, ["event_date", "user_id"], "left").fillna(
        0, list(MESSAGE_MEASURES)
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Combine feed and messenger measures into one row per profile, with 0 for an unused service."""
    profiles = feed_profiles(events).unionByName(
        sender_profiles(events), allowMissingColumns=True
    )
    return profiles.groupBy(*PROFILE_KEYS).agg(
        *totals("views", "likes", *MESSAGE_MEASURES)
    )


def user_messages(messages: DataFrame) -> DataFrame:
    """Count messages and contacts in each direction per day and user, including receive-only users."""
    pair_counts = (
        messages.filter(is_delivered())
        .groupBy("event_date", "user_id", "receiver_id")
        .count()
    )
    participants = explode_rows(
        [
            {"user_id": col("user_id"), "sent": True},
            {"user_id": col("receiver_id"), "sent": False},
        ]
    )
    is_sender = col("sent")
    return (
        pair_counts.select("event_date", "count", participants)
        .groupBy("event_date", "user_id")
        .agg(
            total("count", is_sender).alias("messages_sent"),
            count_if(is_sender).alias("users_sent"),
            total("count", ~is_sender).alias("messages_received"),
            count_if(~is_sender).alias("users_received"),
        )
    )


def receiver_profiles(events: DataFrame, history: DataFrame) -> DataFrame:
    """Count messages and senders per day and receiver in ``events``, and flag receivers who also ``sent`` that day.

    Attributes come from the user's latest row in ``history`` as of that day, with ties broken by the greatest
    values, and are null if there is no such row. Both inputs are aggregated per user and day before the union.
    """
    received = (
        events.filter(is_delivered())
        .groupBy("event_date", "receiver_id")
        .agg(
            total("messages").alias("messages_received"),
            count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )
    daily_snapshots = history.groupBy("event_date", "user_id").agg(
        F.max(struct("time", *DIMENSIONS)).alias("latest"),
        when(total("message_rows") > 0, col("event_date")).alias("sent_on"),
    )
    as_of_window = Window.partitionBy("user_id").orderBy("event_date")
    timeline = received.unionByName(daily_snapshots, allowMissingColumns=True)
    forward_filled = timeline.withColumns(
        {name: F.max(name).over(as_of_window) for name in ("latest", "sent_on")}
    )
    return forward_filled.filter(col("messages_received").isNotNull()).select(
        "event_date",
        "user_id",
        *[f"latest.{dimension}" for dimension in DIMENSIONS],
        "messages_received",
        "users_received",
        col("sent_on").eqNullSafe(col("event_date")).alias("sent"),
    )


def dimension_slices(
    activity: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    measures: Sequence[str] = SLICE_MEASURES,
) -> DataFrame:
    """Sum the measures per day by each dimension separately. Null values form their own slice."""
    aggregated = activity.groupBy("event_date", *dimensions).agg(*totals(*measures))
    unpivoted = aggregated.select(
        "event_date", unpivot_dimensions(dimensions), *measures
    )
    return unpivoted.groupBy("event_date", "dimension", "dimension_value").agg(
        *totals(*measures)
    )


def receiver_slices(receivers: DataFrame) -> DataFrame:
    """Aggregate :func:`receiver_profiles` into dimension slices, with subtotals for receive-only users."""
    is_receive_only = (~col("sent")).cast("long")
    measures = {
        "receivers": lit(1),
        "messages_received": col("messages_received"),
        "users_received": col("users_received"),
        "receive_only_users": is_receive_only,
        "receive_only_messages": is_receive_only * col("messages_received"),
    }
    return dimension_slices(receivers.withColumns(measures), measures=list(measures))


def daily_slices(events: DataFrame) -> DataFrame:
    """Build the metrics table rows, equivalent to applying :func:`dimension_slices` to :func:`user_activity`.

    Views and likes are additive, so the much larger feed log is never shuffled by user.
    """
    feed_totals = feed_profiles(events, ("event_date", *DIMENSIONS))
    return dimension_slices(
        feed_totals.unionByName(sender_profiles(events), allowMissingColumns=True)
    )
