"""Union of the feed and message logs as a single event table of additive counts.

Cross-service metrics need only one aggregation over this table. This avoids the row fan-out of joining
the logs for highly active users, and lets each task partially aggregate those skewed keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from feedgauge.functions.columns import totals
from feedgauge.functions.events import IS_DELIVERED, IS_LIKE, IS_VIEW

FEED_SERVICE = "feed"
MESSENGER_SERVICE = "messenger"
COUNT_COLUMNS = ("feed_rows", "actions", "views", "likes", "message_rows", "messages")

_EVENT_COLUMNS = (
    "user_id",
    "receiver_id",
    "time",
    "event_date",
    "received_at",
    "gender",
    "age",
    "os",
    "source",
    "country",
)


def _to_events(log: DataFrame, service: str, **conditions: str) -> DataFrame:
    count_exprs = [
        f"bigint({conditions.get(name, 'false')}) AS {name}" for name in COUNT_COLUMNS
    ]
    return log.selectExpr(f"'{service}' AS service", *_EVENT_COLUMNS, *count_exprs)


def feed_events(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the event schema, with a 0/1 indicator in each of :data:`COUNT_COLUMNS`."""
    with_receiver = feed.withColumn("receiver_id", lit(None).cast("long"))
    return _to_events(
        with_receiver,
        FEED_SERVICE,
        feed_rows="true",
        actions="action IS NOT NULL",
        views=IS_VIEW,
        likes=IS_LIKE,
    )


def message_events(messages: DataFrame) -> DataFrame:
    """Convert message rows to the event schema, with a 0/1 indicator in each of :data:`COUNT_COLUMNS`.

    ``user_id`` is the sender.
    """
    return _to_events(
        messages, MESSENGER_SERVICE, message_rows="true", messages=IS_DELIVERED
    )


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs, producing one event per input row."""
    return feed_events(feed).unionByName(message_events(messages))


def aggregate_counts(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the count columns by ``keys``. The result can replace ``events`` wherever only those keys are needed."""
    return events.groupBy(*keys).agg(*totals(*COUNT_COLUMNS))
