"""Outbox that stores messages and their chart data for a delivery service to send."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from feedgauge.functions.dates import day_start, utc_date
from feedgauge.functions.messages import alert_text
from feedgauge.session import distinct_values, materialize
from feedgauge.sources.sinks import DailyTable, WriteDistribution, materialize_table
from feedgauge.sources.tables import DATE, INT, TEXT, TIMESTAMP, columns

MESSAGE_SCHEMA = columns(
    topic=TEXT, subject=TEXT, ts=TIMESTAMP, message=TEXT, revision=INT, event_date=DATE
)

_MESSAGE_KEY = ["topic", "subject", "ts"]
_ALERT_TOPIC = "alert"


def _get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    latest_df = revisions_df.groupBy(*_MESSAGE_KEY).agg(
        F.max(struct("revision", "message")).alias("latest")
    )
    return latest_df.select(*_MESSAGE_KEY, "latest.*")


def _build_alert_messages(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.select(
        col("metric").alias("subject"), "ts", alert_text().alias("message")
    )


class Outbox:
    """A directory with an append-only, date-partitioned ``messages`` table and one table per chart in ``attachments``.

    Messages are keyed by topic, subject and the timestamp ``ts`` they refer to. A row with a higher ``revision``
    supersedes the message, or retracts it if that row's text is null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = path
        self._messages = DailyTable(
            spark,
            f"{path}/messages",
            MESSAGE_SCHEMA,
            layout=WriteDistribution.FILE_PER_PARTITION,
        )

    def revisions(self) -> DataFrame:
        """Return the full message history, including corrections and retractions."""
        return self._messages.read()

    def messages(self) -> DataFrame:
        """Return the latest revision of each message, excluding retracted messages."""
        return (
            _get_latest_revisions(self.revisions())
            .drop("revision")
            .dropna(subset=["message"])
        )

    def post(self, topic: str, messages_df: DataFrame) -> None:
        """Append ``(subject, ts, message)`` rows, skipping existing message keys so retries are idempotent."""
        keyed_df = materialize(
            messages_df.withColumns({"topic": lit(topic), "event_date": utc_date("ts")})
        )
        if dates := distinct_values(keyed_df, "event_date"):
            new_messages_df = keyed_df.join(
                self._messages.read_partitions(dates), _MESSAGE_KEY, "left_anti"
            )
            self._messages.append(new_messages_df.withColumn("revision", lit(1)))

    def revise_alerts(self, alerts_df: DataFrame, dates: Collection[date]) -> None:
        """Post, revise and retract alert messages so that those for ``dates`` exactly match ``alerts_df``."""
        posted_df = _get_latest_revisions(
            self._messages.read_partitions(dates).filter(col("topic") == _ALERT_TOPIC)
        )
        changes_df = materialize(
            _build_alert_messages(alerts_df)
            .withColumn("topic", lit(_ALERT_TOPIC))
            .join(
                posted_df.withColumnRenamed("message", "posted"), _MESSAGE_KEY, "full"
            )
            .filter(~col("message").eqNullSafe(col("posted")))
            .withColumns(
                {
                    "revision": coalesce("revision", lit(0)) + 1,
                    "event_date": utc_date("ts"),
                }
            )
        )
        self._messages.append(changes_df)

    def post_report(self, name: str, run_date: date, digest_df: DataFrame) -> None:
        """Post the ``message`` of a single-row digest, unless the report was already posted for ``run_date``."""
        key_columns = {"subject": lit(name), "ts": day_start(lit(run_date))}
        self.post("report", digest_df.select("message").withColumns(key_columns))

    def post_alerts(self, alerts_df: DataFrame) -> None:
        """Post one message per alert, unless one was already posted for that metric and 15-minute bucket."""
        self.post(_ALERT_TOPIC, _build_alert_messages(alerts_df))

    def attach(self, name: str, run_id: object, df: DataFrame) -> DataFrame:
        """Write a chart's data for one run, overwriting output from any failed attempt, and read it back."""
        return materialize_table(
            df, f"{self._folder}/attachments/{name}", f"run={run_id}"
        )
