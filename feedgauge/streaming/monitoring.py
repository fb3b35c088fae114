"""15-minute metrics and alerts, updated incrementally per micro-batch."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    expr,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedgauge.functions.columns import total, totals
from feedgauge.functions.dates import quarter_hour_start, quarter_hour_end, utc_date
from feedgauge.operators import anomalies
from feedgauge.operators.events import feed_events
from feedgauge.session import materialize, run_concurrently
from feedgauge.sources import storage
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.sinks import DailyTable, WriteDistribution, OutputTable
from feedgauge.sources.tables import DATE, DOUBLE, FEED, LONG, TEXT, TIMESTAMP, columns
from feedgauge.streaming.ledger import DailyTotals, AggregateStateTable, add_batch_id
from feedgauge.streaming.runner import StreamView

_BUCKET_SCHEMA = columns(
    service=TEXT,
    ts=TIMESTAMP,
    users=LONG,
    views=LONG,
    likes=LONG,
    mess=LONG,
    event_date=DATE,
)
ALERT_SCHEMA = columns(
    metric=TEXT,
    ts=TIMESTAMP,
    value=DOUBLE,
    low=DOUBLE,
    up=DOUBLE,
    deviation=DOUBLE,
    event_date=DATE,
)


def _is_on_time() -> Column:
    return col("received_at") < quarter_hour_end(quarter_hour_start("time"))


def _open_summary_table(
    spark: SparkSession, path: str, schema: StructType
) -> DailyTable:
    return DailyTable(spark, path, schema, layout=WriteDistribution.FILE_PER_PARTITION)


class _BucketAggregator:
    """Maintains sums and exact distinct user counts per 15-minute bucket. Each batch adds its sums and new users."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        users: str,
    ):
        self._users = users
        self._key = ("event_date", *key, "user_id")
        seen_schema = StructType(
            [
                *(schema[name] for name in ("event_date", *key)),
                *columns(user_id=LONG, batches=LONG),
            ]
        )
        self._seen = AggregateStateTable(
            spark, f"{folder}/users", seen_schema, self._key
        )
        self._totals = DailyTotals(
            _open_summary_table(spark, f"{folder}/buckets", schema),
            f"{folder}/totals",
            key,
        )
        self.table = self._totals.table

    def add(self, partials: DataFrame, batch_id: int) -> Collection[date]:
        """Merge materialized partial sums per bucket and ``user_id`` (null means no user); return the affected days."""
        bucket_starts = collect_set(unix_seconds("ts")).alias("seconds")
        starts_by_day = dict(
            partials.groupBy("event_date").agg(bucket_starts).collect()
        )
        starts_sql = ", ".join(
            f"timestamp_seconds({start})"
            for starts in starts_by_day.values()
            for start in starts
        )
        bucket_filter = (
            expr(f"ts IN ({starts_sql})") if batch_id and starts_sql else None
        )
        visits = partials.dropna(subset=["user_id"]).withColumn("batches", lit(1))
        with self._seen.adding(visits, batch_id) as state_update:
            new_users = state_update.difference(
                self._counted, [self._users], self._key, bucket_filter
            )
            increments = partials.withColumn(self._users, lit(0)).unionByName(
                new_users, allowMissingColumns=True
            )
            self._totals.add(increments, batch_id, starts_by_day)
        return starts_by_day

    def _counted(self, seen_users: DataFrame) -> DataFrame:
        return seen_users.withColumn(self._users, lit(1))


class BucketMetrics(StreamView):
    """Exact app event metrics per service and 15-minute bucket. Late-arriving rows update their bucket."""

    input_columns = (
        "service",
        "user_id",
        "time",
        "event_date",
        "views",
        "likes",
        "messages",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._buckets = _BucketAggregator(
            spark, folder, _BUCKET_SCHEMA, ("ts", "service"), "users"
        )
        self.table = self._buckets.table

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)

    def add(self, events: DataFrame, batch_id: int) -> Collection[date]:
        """Aggregate a micro-batch and return the days whose buckets changed."""
        by_user = events.groupBy(
            "event_date", "service", quarter_hour_start("time").alias("ts"), "user_id"
        )
        return self._buckets.add(
            materialize(by_user.agg(*anomalies.service_counts())), batch_id
        )

    def result(self) -> DataFrame:
        """Return the closed buckets, which are all but the latest for each service."""
        buckets = self.table.read().withColumn(
            "newest", F.max("ts").over(Window.partitionBy("service"))
        )
        return buckets.filter(col("ts") < col("newest")).drop("newest", "event_date")


class BoundedLateness(StreamView):
    """Feed metrics that accept late rows, by default until the end of the day after their event date.

    Lateness is based on each row's ``received_at`` rather than a watermark, so the result does not depend
    on batch boundaries. Rows past the grace period are counted and quarantined in the ``dropped`` table.
    """

    input_columns = FEED.dated_schema.names

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 1):
        super().__init__(folder)
        self._grace_days = grace_days
        count_cols = dict.fromkeys(
            (
                "on_time_rows",
                "late_rows",
                "dropped_rows",
                "users_feed",
                "views",
                "likes",
            ),
            LONG,
        )
        schema = columns(ts=TIMESTAMP, **count_cols, event_date=DATE)
        self._buckets = _BucketAggregator(spark, folder, schema, ["ts"], "users_feed")
        dropped_schema = StructType([*FEED.dated_schema, StructField("batch_id", LONG)])
        self.dropped = OutputTable(
            spark, f"{folder}/dropped", dropped_schema, ["batch_id"]
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        is_dropped = datediff(utc_date("received_at"), "event_date") > self._grace_days
        partials = (
            feed_events(batch)
            .withColumns(
                {
                    "ts": quarter_hour_start("time"),
                    "user_id": when(~is_dropped, col("user_id")),
                }
            )
            .groupBy("event_date", "ts", "user_id")
            .agg(
                count_if(_is_on_time()).alias("on_time_rows"),
                count_if(~_is_on_time() & ~is_dropped).alias("late_rows"),
                count_if(is_dropped).alias("dropped_rows"),
                *[total(name, ~is_dropped).alias(name) for name in ("views", "likes")],
            )
        )
        dropped_events = add_batch_id(batch.filter(is_dropped), batch_id)
        run_concurrently(
            batch.sparkSession,
            lambda: self._buckets.add(materialize(partials), batch_id),
            lambda: self.dropped.replace_partitions(dropped_events),
        )

    def result(self) -> DataFrame:
        """Return one row per 15-minute bucket."""
        return self._buckets.table.read().drop("event_date")


class AlertMonitor(StreamView):
    """Raises alerts from app events received before the end of their 15-minute bucket.

    A bucket closes once its service has received any row after the bucket's end. Batches only update the buckets
    and record the earliest affected day. Alerts are evaluated from that day onward once the stream has caught up,
    so an out-of-order backlog raises no alert on an incomplete bucket. If a later file still changes an alert,
    its message is updated or retracted. The stored buckets provide the series history, so it survives a restart.
    """

    input_columns = (*BucketMetrics.input_columns, "received_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: anomalies.BandConfig = anomalies.BandConfig(),
    ):
        super().__init__(folder)
        self._spark, self._rule = spark, rule
        self._metrics = BucketMetrics(spark, folder)
        clock_schema = columns(service=TEXT, received_at=TIMESTAMP)
        self._clocks = AggregateStateTable(
            spark, f"{folder}/clocks", clock_schema, ["service"], {"received_at": F.max}
        )
        self._closed = _open_summary_table(
            spark, f"{folder}/closed_buckets", _BUCKET_SCHEMA
        )
        self._alerts = _open_summary_table(spark, f"{folder}/alerts", ALERT_SCHEMA)
        self.outbox = Outbox(spark, f"{folder}/outbox")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        keys = [
            "event_date",
            "service",
            quarter_hour_start("time").alias("time"),
            "user_id",
            _is_on_time().alias("on_time"),
        ]
        aggregates = F.max("received_at").alias("received_at"), *totals(
            "views", "likes", "messages"
        )
        partials = materialize(batch.groupBy(*keys).agg(*aggregates))
        changed_days, _ = run_concurrently(
            batch.sparkSession,
            lambda: self._metrics.add(partials.filter("on_time"), batch_id),
            lambda: self._clocks.add(partials, batch_id),
        )
        self._note_unjudged(min([self._first_unjudged(), *changed_days]))

    def settle(self) -> None:
        first_pending_day = self._first_unjudged()
        stored_days = sorted(self._metrics.table.days())
        if not (
            pending_days := [day for day in stored_days if day >= first_pending_day]
        ):
            return
        buckets = materialize(
            self._metrics.table.read_partitions(pending_days).join(
                self._clocks.read(), "service"
            )
        )
        is_closed = quarter_hour_end("ts") <= col("received_at")
        closed_buckets = buckets.filter(is_closed).drop("received_at")
        series = anomalies.metric_series(closed_buckets)
        series = series.unionByName(
            self._points_before(series, stored_days[: -len(pending_days)])
        )
        alerts = anomalies.find_alerts(series, ["metric"], self._rule).withColumn(
            "event_date", utc_date("ts")
        )
        alerts = materialize(alerts.filter(col("event_date") >= pending_days[0]))
        run_concurrently(
            self._spark,
            lambda: self._closed.replace_partitions(closed_buckets),
            lambda: self._alerts.replace_days(alerts, pending_days),
            lambda: self.outbox.revise_alerts(alerts, pending_days),
        )
        self._note_unjudged(
            buckets.filter(~is_closed).agg(F.min("event_date")).first()[0] or date.max
        )

    def _points_before(
        self, series: DataFrame, earlier_days: Sequence[date]
    ) -> DataFrame:
        """Load history for each metric in ``series``, doubling a one-day lookback until there are enough points."""
        lookback_days = 1
        while True:
            points = anomalies.metric_series(
                self._closed.read_partitions(earlier_days[-lookback_days:])
            )
            covered_metrics = (
                points.groupBy("metric")
                .count()
                .filter(col("count") >= self._rule.memory)
            )
            if (
                lookback_days >= len(earlier_days)
                or series.join(covered_metrics, "metric", "left_anti").isEmpty()
            ):
                return points
            lookback_days *= 2

    def _first_unjudged(self) -> date:
        """Return the first day to evaluate. With no marker (e.g. after an interrupted write), all days are pending."""
        marker = storage.read_json(self._spark, f"{self.folder}/_unjudged.json")
        return date.fromisoformat(marker) if marker else date.min

    def _note_unjudged(self, day: date) -> None:
        storage.write_json(
            self._spark, f"{self.folder}/_unjudged.json", day.isoformat()
        )

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self._alerts.read().drop("event_date")
