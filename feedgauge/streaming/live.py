"""Low-latency monitoring: watermarked window aggregations and stateful alerting, both in Spark's state store.

The cost of a micro-batch depends only on its own rows and state stays bounded. The trade-off is that a bucket is
final once emitted. Rows behind the watermark are counted as dropped, and only the exact jobs will include them.

Each service needs its own query and watermark. Otherwise the source that is ahead would make the other's rows late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_seconds,
    trunc,
    try_divide,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedgauge.functions.columns import totals
from feedgauge.functions.dates import add_seconds, quarter_hour_start, utc_date
from feedgauge.operators.anomalies import TOLERANCE, BandConfig, service_counts
from feedgauge.session import materialize, run_concurrently
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.sinks import DailyTable, WriteDistribution, OutputTable
from feedgauge.sources.tables import DATE, LONG, TEXT, TIMESTAMP, columns
from feedgauge.streaming.ledger import AggregateStateTable, add_batch_id
from feedgauge.streaming.monitoring import ALERT_SCHEMA
from feedgauge.streaming.runner import StreamView

# ``time`` comes from the device clock. Events further ahead of the collector clock must not advance the watermark.
MAX_CLOCK_LEAD_SECONDS = 300

_COUNT_COLUMNS = {"views": LONG, "likes": LONG, "messages": LONG}
_EVENT_SCHEMA = columns(
    service=TEXT,
    user_id=LONG,
    time=TIMESTAMP,
    received_at=TIMESTAMP,
    **_COUNT_COLUMNS,
    batch_id=LONG,
)
_ARRIVAL_SCHEMA = columns(
    week=DATE, ts=TIMESTAMP, service=TEXT, arrived_rows=LONG, ahead_rows=LONG
)


def _exceeds_max_clock_lead() -> Column:
    return col("time") > add_seconds("received_at", MAX_CLOCK_LEAD_SECONDS)


def closed_buckets(events: DataFrame, watermark_delay: str) -> DataFrame:
    """Aggregate one service's events into 15-minute buckets, each emitted once the watermark passes its end.

    Streaming has no exact distinct count, so events are grouped by user first and those groups are then counted.
    """
    user_totals = (
        events.where(~_exceeds_max_clock_lead())
        .withWatermark("time", watermark_delay)
        .groupBy(window("time", "15 minutes"), "service", "user_id")
        .agg(*totals(*_COUNT_COLUMNS), count("*").alias("counted_rows"))
    )
    buckets = user_totals.groupBy("window", "service").agg(
        count("*").alias("users"), *service_counts(), *totals("counted_rows")
    )
    return buckets.selectExpr(
        "service",
        "window.start AS ts",
        "users",
        "views",
        "likes",
        "mess",
        "counted_rows",
    )


class IngestionStats(StreamView):
    """Counts the rows received per bucket and quarantines future-dated events in the ``ahead`` table."""

    input_columns = _EVENT_SCHEMA.names[:-1]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._arrivals = AggregateStateTable(
            spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, ("week", "ts", "service")
        )
        self.ahead = OutputTable(spark, f"{folder}/ahead", _EVENT_SCHEMA, ["batch_id"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        bucket_cols = {
            "week": trunc(utc_date("time"), "week"),
            "ts": quarter_hour_start("time"),
        }
        arrivals = batch.withColumns(
            {
                **bucket_cols,
                "arrived_rows": lit(1),
                "ahead_rows": _exceeds_max_clock_lead().cast("int"),
            }
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self._arrivals.add(arrivals, batch_id),
            lambda: self.ahead.replace_partitions(
                add_batch_id(batch.where(_exceeds_max_clock_lead()), batch_id)
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per service and 15-minute bucket."""
        return self._arrivals.read().drop("week")

    def losses(self, emitted: DataFrame) -> DataFrame:
        """Return buckets with dropped rows: future-dated (``ahead_rows``) or received once final (``late_rows``)."""
        last_emitted_ts = F.max(when(col("counted_rows") > 0, col("ts"))).over(
            Window.partitionBy("service")
        )
        uncounted_rows = (
            col("arrived_rows") - col("ahead_rows") - coalesce("counted_rows", lit(0))
        )
        late_rows = (
            when(col("ts") <= last_emitted_ts, uncounted_rows)
            .otherwise(0)
            .alias("late_rows")
        )
        drop_counts = (
            self.result()
            .join(emitted, ["service", "ts"], "left")
            .select("service", "ts", "ahead_rows", late_rows)
        )
        return drop_counts.where("ahead_rows > 0 OR late_rows > 0")


class AlertSink(StreamView):
    """Stores and posts each alert from :func:`detect_alerts` exactly once."""

    input_columns = ALERT_SCHEMA.names[:-1]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._table = DailyTable(
            spark,
            f"{folder}/alerts",
            ALERT_SCHEMA,
            layout=WriteDistribution.FILE_PER_PARTITION,
        )
        self._outbox = Outbox(spark, f"{folder}/outbox")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        alerts = materialize(batch.withColumn("event_date", utc_date("ts")))
        run_concurrently(
            batch.sparkSession,
            lambda: self._table.append_new(alerts, ["metric", "ts"]),
            lambda: self._outbox.post_alerts(alerts),
        )

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self._table.read().drop("event_date")


def detect_alerts(series: DataFrame, rule: BandConfig = BandConfig()) -> DataFrame:
    """Apply the alert rule to a stream of ``(metric, ts, value)``, keeping each metric's recent values as state."""
    width = rule.width
    history = rule.history
    smoothing = rule.smoothing

    def detect_breaches(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        points = pd.concat(batches).sort_values("seconds", ignore_index=True)
        recent_values = list(state.get[0]) if state.exists else []
        values = pd.Series(
            [*recent_values, *points["value"]],
            index=range(-len(recent_values), len(points)),
        )
        state.update((values.tail(history + smoothing).tolist(),))
        q25, q75 = (values.shift().rolling(history).quantile(q) for q in (0.25, 0.75))
        bounds = pd.DataFrame(
            {"low": q25 - width * (q75 - q25), "up": q75 + width * (q75 - q25)}
        )
        with_bounds = points.join(
            bounds.rolling(smoothing + 1, min_periods=1).mean()
        ).assign(previous=values.shift())
        yield with_bounds[
            (with_bounds["value"] - with_bounds["up"] > TOLERANCE)
            | (with_bounds["low"] - with_bounds["value"] > TOLERANCE)
        ]

    breaches = (
        series.select("metric", unix_seconds("ts").alias("seconds"), "value")
        .groupBy("metric")
        .applyInPandasWithState(
            detect_breaches,
            "metric string, seconds long, value double, low double, up double, previous double",
            "recent array<double>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    deviation = F.abs(1 - try_divide("value", "previous"))
    return breaches.select(
        "metric",
        timestamp_seconds("seconds").alias("ts"),
        "value",
        "low",
        "up",
        deviation.alias("deviation"),
    )
