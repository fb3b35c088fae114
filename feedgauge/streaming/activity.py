"""Daily metrics by dimension and same-day senders, updated incrementally from app events.

Both logs are consumed as a single event stream, so the results do not depend on their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType

from feedgauge.functions.columns import explode_rows, total
from feedgauge.functions.events import is_delivered
from feedgauge.operators.activity import (
    DIMENSIONS,
    MESSAGE_MEASURES,
    dimension_slices,
    feed_profiles,
)
from feedgauge.operators.events import (
    COUNT_COLUMNS,
    MESSENGER_SERVICE,
    aggregate_counts,
)
from feedgauge.session import distinct_values, materialize
from feedgauge.sources.sinks import DailyTable, open_metrics_table
from feedgauge.sources.tables import DATE, INT, LONG, TEXT, TIMESTAMP, columns
from feedgauge.streaming.ledger import DailyTotals, AggregateStateTable
from feedgauge.streaming.runner import StreamView

_USER_DAY_KEY = ("event_date", "user_id")
_CONTACT_KEY = (*_USER_DAY_KEY, "receiver_id")
_RECEIVED_MEASURES = ("messages_received", "users_received")
_ATTRIBUTES = {"os": TEXT, "gender": INT, "age": INT}
_CONTACT_SCHEMA = columns(
    event_date=DATE, user_id=LONG, receiver_id=LONG, **_ATTRIBUTES, messages=LONG
)
_USER_SCHEMA = columns(
    event_date=DATE,
    user_id=LONG,
    sends=BooleanType(),
    **_ATTRIBUTES,
    **dict.fromkeys(MESSAGE_MEASURES, LONG),
)
_SENDER_SCHEMA = columns(
    event_date=DATE,
    user_id=LONG,
    first_view=TIMESTAMP,
    first_message=TIMESTAMP,
    views=LONG,
    messages=LONG,
)


def _people(contacts: DataFrame) -> DataFrame:
    """Return sent counts for each sender profile and, as separate rows, received counts for each user."""
    sent_df = contacts.select(
        *_USER_DAY_KEY,
        *DIMENSIONS,
        explode_rows(
            [
                {
                    "sends": True,
                    "messages_sent": col("messages"),
                    "users_sent": is_delivered().cast("long"),
                }
            ]
        ),
    )
    pairs_df = (
        contacts.filter(is_delivered())
        .groupBy(*_CONTACT_KEY)
        .agg(total("messages").alias("messages_received"))
    )
    received_df = pairs_df.selectExpr(
        "event_date",
        "receiver_id AS user_id",
        "false AS sends",
        "messages_received",
        "1L AS users_received",
    )
    return sent_df.unionByName(received_df, allowMissingColumns=True)


def _build_sender_profiles(people: DataFrame) -> DataFrame:
    received_totals = {
        name: F.sum(name).over(Window.partitionBy(*_USER_DAY_KEY))
        for name in _RECEIVED_MEASURES
    }
    return people.withColumns(received_totals).filter("sends")


class DailyMetrics(StreamView):
    """Maintains the metrics table incrementally, producing the same rows as the daily batch load.

    Views and likes are additive. New contacts update the sender's and receiver's metrics, and those deltas
    propagate to the dimension slices.
    """

    input_columns = (
        "service",
        "user_id",
        "receiver_id",
        "event_date",
        *DIMENSIONS,
        *COUNT_COLUMNS,
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        self._contacts = AggregateStateTable(
            spark,
            f"{output_dir}/contacts",
            _CONTACT_SCHEMA,
            (*_CONTACT_KEY, *DIMENSIONS),
        )
        self._people = AggregateStateTable(
            spark,
            f"{output_dir}/people",
            _USER_SCHEMA,
            (*_USER_DAY_KEY, "sends", *DIMENSIONS),
        )
        table = open_metrics_table(spark, f"{output_dir}/user_metrics_daily")
        self._slices = DailyTotals(
            table, f"{output_dir}/totals", ("dimension", "dimension_value")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_message = col("service") == MESSENGER_SERVICE
        # Only contacts need distinct counts, so feed rows can be aggregated without user_id.
        sender_id = when(is_message, col("user_id")).alias("user_id")
        counts_df = materialize(
            aggregate_counts(
                batch_df, "event_date", "service", sender_id, "receiver_id", *DIMENSIONS
            )
        )
        feed_df = feed_profiles(counts_df, ("event_date", *DIMENSIONS))
        with (
            self._contacts.adding(
                counts_df.filter(is_message), batch_id
            ) as contacts_delta,
            self._people.adding(
                contacts_delta.difference(_people, MESSAGE_MEASURES, _CONTACT_KEY),
                batch_id,
            ) as users_delta,
        ):
            senders_df = users_delta.difference(
                _build_sender_profiles, MESSAGE_MEASURES, _USER_DAY_KEY
            )
            increments_df = dimension_slices(
                senders_df.unionByName(feed_df, allowMissingColumns=True)
            )
            self._slices.add(
                increments_df, batch_id, distinct_values(counts_df, "event_date")
            )

    def result(self) -> DataFrame:
        """Return the stored daily metrics by dimension."""
        return self._slices.table.read()


class SameDaySenders(StreamView):
    """Tracks users who viewed the feed and sent a message on the same day.

    Each micro-batch looks up only its own users, and rewrites a date partition if any of them qualifies on that date.
    """

    input_columns = ("user_id", "time", "event_date", "views", "messages")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        first_event_aggs = {"first_view": F.min, "first_message": F.min}
        self._users = AggregateStateTable(
            spark,
            f"{output_dir}/users",
            _SENDER_SCHEMA,
            _USER_DAY_KEY,
            first_event_aggs,
        )
        # A user's counts increase monotonically, so the maximum is the latest value.
        match_aggs = first_event_aggs | {"views": F.max, "messages": F.max}
        self._matches = AggregateStateTable(
            spark, f"{output_dir}/matches", _SENDER_SCHEMA, _USER_DAY_KEY, match_aggs
        )
        self._table = DailyTable(
            spark, f"{output_dir}/same_day_senders", _SENDER_SCHEMA
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        has_viewed = col("views") > 0
        has_sent = col("messages") > 0
        event_times = {
            "first_view": when(has_viewed, col("time")),
            "first_message": when(has_sent, col("time")),
        }
        with (
            self._users.adding(
                batch_df.filter(has_viewed | has_sent).withColumns(event_times),
                batch_id,
            ) as users_delta,
            self._matches.adding(
                users_delta.after(_USER_DAY_KEY).filter(has_viewed & has_sent), batch_id
            ) as matches_delta,
        ):
            self._table.replace_partitions(matches_delta.whole_scopes())

    def result(self) -> DataFrame:
        """Return one row per date and user."""
        return self._table.read()
