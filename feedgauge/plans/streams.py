"""Structured Streaming jobs over the input tables.

By default, each job processes all available files and returns its stored result. Rerun it with the same
``output`` to resume from its checkpoint, or pass a trigger interval as ``every`` (e.g. ``"1 minute"``) to keep it running.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from feedgauge.operators.anomalies import BandConfig, metric_series
from feedgauge.operators.events import (
    FEED_SERVICE,
    MESSENGER_SERVICE,
    app_events,
    feed_events,
    message_events,
)
from feedgauge.operators.experiments import Experiments
from feedgauge.session import resolve_output_dir
from feedgauge.sources.sinks import materialize_table
from feedgauge.sources.tables import EXPERIMENTS, FEED, FEED_EXPORTS, MESSAGES
from feedgauge.streaming import live
from feedgauge.streaming.activity import DailyMetrics, SameDaySenders
from feedgauge.streaming.experiments import ExperimentMetrics
from feedgauge.streaming.exports import ExportLanding
from feedgauge.streaming.monitoring import AlertMonitor, BoundedLateness, BucketMetrics
from feedgauge.streaming.runner import append_to_files, await_all, run_view, start_view


def _read_event_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return app_events(
        FEED.stream(spark, data_dir, files_per_batch),
        MESSAGES.stream(spark, data_dir, files_per_batch),
    )


def stream_metrics_15m(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact 15-minute metrics for both services and return the closed buckets."""
    view = BucketMetrics(spark, resolve_output_dir(spark, output, "stream-metrics"))
    return run_view(view, _read_event_stream(spark, data_dir, files_per_batch), every)


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain 15-minute feed metrics with bounded lateness, counting all late and dropped rows."""
    view = BoundedLateness(spark, resolve_output_dir(spark, output, "stream-lateness"))
    return run_view(view, FEED.stream(spark, data_dir, files_per_batch), every)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    width: float = BandConfig.width,
    history: int = BandConfig.history,
) -> DataFrame:
    """Raise alerts as each 15-minute bucket closes, using the rows received by then.

    Each alert is posted once to the ``outbox`` directory under ``output`` after the backlog is processed. If a
    later file changes the result, the message is revised or retracted.
    """
    view = AlertMonitor(
        spark,
        resolve_output_dir(spark, output, "stream-alerts"),
        BandConfig(width, history),
    )
    return run_view(view, _read_event_stream(spark, data_dir, files_per_batch), every)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily metrics by OS, gender and age, including the current partial day."""
    events_df = _read_event_stream(spark, data_dir, files_per_batch)
    return run_view(
        DailyMetrics(spark, resolve_output_dir(spark, output, "stream-slices")),
        events_df,
        every,
    )


def stream_same_day_senders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track users who view the feed and send a message on the same day."""
    view = SameDaySenders(spark, resolve_output_dir(spark, output, "stream-senders"))
    return run_view(view, _read_event_stream(spark, data_dir, files_per_batch), every)


def stream_experiment_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain cumulative metrics for each experiment group."""
    experiments = Experiments(EXPERIMENTS.read(spark, data_dir))
    view = ExperimentMetrics(
        spark, resolve_output_dir(spark, output, "stream-experiments"), experiments
    )
    return run_view(view, FEED.stream(spark, data_dir, files_per_batch), every)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each line of incoming feed exports exactly once and return ingestion statistics per file."""
    view = ExportLanding(spark, resolve_output_dir(spark, output, "stream-exports"))
    return run_view(view, FEED_EXPORTS.stream(spark, data_dir, files_per_batch), every)


class _LiveBucketQueries:
    """Streaming queries that write each service's buckets to ``output``, plus one that tracks dropped rows."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lateness: str,
        output: str,
        files_per_batch: int | None,
        every: str | None,
    ):
        self._spark = spark
        self._output = output
        self._intake = live.IngestionStats(spark, f"{output}/intake")
        streams_by_path = {
            f"{output}/buckets/{FEED_SERVICE}": feed_events(
                FEED.stream(spark, data_dir, files_per_batch)
            ),
            f"{output}/buckets/{MESSENGER_SERVICE}": message_events(
                MESSAGES.stream(spark, data_dir, files_per_batch)
            ),
        }
        self._buckets = {
            path: live.closed_buckets(events_df, lateness)
            for path, events_df in streams_by_path.items()
        }
        self.queries = [
            append_to_files(buckets_df, path, every)
            for path, buckets_df in self._buckets.items()
        ]
        self.queries.append(
            start_view(
                self._intake,
                reduce(DataFrame.unionByName, streams_by_path.values()),
                every,
            )
        )

    def emitted(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read and union the emitted buckets of both services."""
        feed_df, messenger_df = (
            reader.schema(df.schema).parquet(path) for path, df in self._buckets.items()
        )
        return feed_df.unionByName(messenger_df)

    def finish(self, *other_queries: StreamingQuery) -> None:
        """Wait for these queries and ``other_queries`` to terminate, then write the ``losses`` table."""
        await_all([*self.queries, *other_queries])
        materialize_table(
            self._intake.losses(self.emitted(self._spark.read)), self._output, "losses"
        )


def live_buckets(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "15 minutes",
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each 15-minute bucket once, as soon as its service's watermark passes the end of the bucket.

    Rows are dropped if they arrive after that, or if their event time is over five minutes ahead of their arrival
    time. The ``losses`` table in ``output`` counts both cases per bucket.
    """
    bucket_queries = _LiveBucketQueries(
        spark,
        data_dir,
        lateness,
        resolve_output_dir(spark, output, "live"),
        files_per_batch,
        every,
    )
    bucket_queries.finish()
    return bucket_queries.emitted(spark.read).drop("counted_rows")


def live_alerts(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "15 minutes",
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    width: float = BandConfig.width,
    history: int = BandConfig.history,
) -> DataFrame:
    """Emit live buckets and check only the new ones for anomalies against each metric's stored history.

    Each alert is posted once to the ``outbox`` directory under ``output``.
    """
    output = resolve_output_dir(spark, output, "live")
    band_config = BandConfig(width, history)
    bucket_queries = _LiveBucketQueries(
        spark, data_dir, lateness, output, files_per_batch, every
    )
    if not every:
        await_all(bucket_queries.queries)
    alert_sink = live.AlertSink(spark, output)
    bucket_queries.finish(
        start_view(
            alert_sink,
            live.detect_alerts(
                metric_series(bucket_queries.emitted(spark.readStream)), band_config
            ),
            every,
        )
    )
    return alert_sink.result()
