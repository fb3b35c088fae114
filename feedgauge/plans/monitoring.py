"""Jobs that monitor 15-minute metrics, and backtest and tune the alert rule."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    inline,
    lit,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from feedgauge.functions.dates import (
    between_times,
    format_utc_time,
    timestamp_literal,
    utc_midnight,
    utc_date,
)
from feedgauge.functions.events import ctr
from feedgauge.operators import anomalies
from feedgauge.operators.anomalies import BandConfig, current_bucket_start
from feedgauge.operators.events import app_events, feed_events, message_events
from feedgauge.plans.defaults import NOW
from feedgauge.session import materialize, resolve_output_dir, run_concurrently
from feedgauge.sources import storage
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.tables import FEED, MESSAGES, read_logs

SEGMENT_COLUMNS = ("os", "source", "country")

_CHECKPOINT_POINTS_SCHEMA = "array<struct<metric: string, ts: long, value: double>>"


def _read_completed_buckets(
    spark: SparkSession, data_dir: str, now: datetime, start: datetime | None = None
) -> DataFrame:
    logs = read_logs(spark, data_dir, between_times(start, current_bucket_start(now)))
    return anomalies.service_buckets(app_events(*logs))


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    width: float = BandConfig.width,
    history: int = BandConfig.history,
    outbox: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Check each metric's latest completed 15-minute bucket against its IQR band, using data since yesterday.

    Each breach produces one outbox message, even across reruns, with its series and band attached
    for charting. Empty buckets are skipped unless ``fill_gaps`` is set, which zero-fills them so
    that a total outage also raises alerts. Returns the alert status of each metric.
    """
    band_config = BandConfig(width, history)
    start, end = anomalies.monitoring_window(now)
    sink = Outbox(spark, resolve_output_dir(spark, outbox, "outbox"))
    buckets = _read_completed_buckets(spark, data_dir, now, start)
    series = materialize(
        anomalies.gap_filled_series(buckets, end)
        if fill_gaps
        else anomalies.metric_series(buckets)
    )
    results = materialize(
        anomalies.get_latest_points(
            anomalies.detect_anomalies(series, ["metric"], band_config), ["metric"]
        )
    )
    alerts = results.filter("is_alert")
    charts = anomalies.chart_bands(
        series.join(alerts, "metric", "left_semi"), ["metric"], band_config
    )
    run_concurrently(
        spark,
        lambda: sink.attach("alert_series", f"{end:%Y-%m-%dT%H%M}", charts),
        lambda: sink.post_alerts(alerts),
    )
    return results.drop("direction")


def metrics_15m(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return all feed and messenger metrics for every completed 15-minute bucket, including empty ones."""
    return anomalies.fill_gaps(
        _read_completed_buckets(spark, data_dir, now), current_bucket_start(now)
    )


def _in_monitoring_window(now: datetime) -> Column:
    return between_times(*anomalies.monitoring_window(now))


def _build_dated_buckets(events: DataFrame) -> DataFrame:
    buckets = anomalies.service_buckets(events)
    return buckets.withColumns(
        {"event_date": utc_date("ts"), "hm": format_utc_time("ts"), "ctr": ctr()}
    )


def feed_metrics_15m(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the alert job's feed input: completed, non-empty 15-minute buckets since yesterday."""
    buckets = _build_dated_buckets(
        feed_events(FEED.read(spark, data_dir, _in_monitoring_window(now)))
    )
    return buckets.selectExpr(
        "ts", "event_date", "hm", "users AS users_feed", "views", "likes", "ctr"
    )


def message_metrics_15m(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the alert job's messenger input: completed, non-empty 15-minute buckets since yesterday."""
    buckets = _build_dated_buckets(
        message_events(MESSAGES.read(spark, data_dir, _in_monitoring_window(now)))
    )
    return buckets.selectExpr("ts", "event_date", "hm", "users AS users_mess", "mess")


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time series of the six monitored metrics, one data point per row."""
    return anomalies.metric_series(
        anomalies.service_buckets(app_events(*read_logs(spark, data_dir)))
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest data point of each monitored metric, to check log freshness."""
    return anomalies.get_latest_points(metric_history(spark, data_dir), ["metric"])


def metric_quartiles(
    spark: SparkSession, data_dir: str, history: int = 12
) -> DataFrame:
    """Return each point with interpolated quartiles of the preceding ``history`` points (three hours by default)."""
    return anomalies.with_quartiles(
        metric_history(spark, data_dir), ["metric"], history
    )


def iqr_bands(
    spark: SparkSession,
    data_dir: str,
    width: float = BandConfig.width,
    history: int = BandConfig.history,
) -> DataFrame:
    """Return each metric's full history with the smoothed IQR band used in alert charts."""
    return anomalies.chart_bands(
        metric_history(spark, data_dir), ["metric"], BandConfig(width, history)
    )


def anomaly_replay(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    width: float = BandConfig.width,
    history: int = BandConfig.history,
) -> DataFrame:
    """Backtest the alert rule and return every alert it would have raised up to ``now``."""
    series = anomalies.metric_series(_read_completed_buckets(spark, data_dir, now))
    return anomalies.find_alerts(series, ["metric"], BandConfig(width, history))


def alert_catch_up(
    spark: SparkSession, data_dir: str, now: datetime = NOW, outbox: str | None = None
) -> DataFrame:
    """Backfill missing alerts up to ``now``, e.g. after missed runs, and return the outbox messages.

    A checkpoint in the outbox stores the previous run's end time and each metric's latest points, so only newer
    15-minute buckets are processed. Each bucket is evaluated once and is not re-evaluated for late-arriving rows.
    """
    outbox_dir = resolve_output_dir(spark, outbox, "outbox")
    band_config = BandConfig()
    sink = Outbox(spark, outbox_dir)
    checkpoint_path = f"{outbox_dir}/_progress/catch_up.json"
    end = current_bucket_start(now)
    checkpoint = storage.read_json(spark, checkpoint_path)
    start = datetime.fromisoformat(checkpoint["end"]) if checkpoint else None
    if start and start >= end:
        return sink.messages()
    is_new = col("ts") >= timestamp_literal(start) if start else lit(True)
    buckets = _read_completed_buckets(
        spark, data_dir, now, start and utc_midnight(start.date())
    ).filter(is_new)
    points_expr = inline(
        from_json(
            lit(json.dumps(checkpoint["points"] if checkpoint else [])),
            _CHECKPOINT_POINTS_SCHEMA,
        )
    )
    previous_points = (
        spark.range(1, numPartitions=1)
        .select(points_expr)
        .withColumn("ts", timestamp_seconds("ts"))
    )
    series = materialize(anomalies.metric_series(buckets).unionByName(previous_points))
    sink.post_alerts(
        anomalies.find_alerts(series, ["metric"], band_config).filter(is_new)
    )

    recency_rank = row_number().over(Window.partitionBy("metric").orderBy(desc("ts")))
    latest_points = (
        series.withColumns({"age": recency_rank, "ts": unix_seconds("ts")})
        .filter(col("age") <= band_config.memory)
        .drop("age")
    )
    storage.write_json(
        spark,
        checkpoint_path,
        {
            "end": end.isoformat(),
            "points": [row.asDict() for row in latest_points.collect()],
        },
    )
    return sink.messages()


def segment_anomalies(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    width: float = BandConfig.width,
    history: int = BandConfig.history,
) -> DataFrame:
    """Return feed alerts per platform, source and country, to catch anomalies that overall totals mask."""
    feed = FEED.read(spark, data_dir, between_times(None, current_bucket_start(now)))
    buckets = anomalies.service_buckets(feed_events(feed), SEGMENT_COLUMNS)
    series = anomalies.metric_series(
        buckets, SEGMENT_COLUMNS, ["users_feed", "views", "likes"]
    )
    return anomalies.find_alerts(
        series, [*SEGMENT_COLUMNS, "metric"], BandConfig(width, history)
    ).drop("direction", "deviation")


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no events per service and platform. These produce no buckets for the alert rule to check."""
    return anomalies.find_outages(app_events(*read_logs(spark, data_dir)))


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    widths: Sequence[int] = (2, 3, 4, 5),
    history_lengths: Sequence[int] = (5, 9, 13),
) -> DataFrame:
    """Count the alerts that each combination of band width and history length would have raised."""
    series = anomalies.metric_series(_read_completed_buckets(spark, data_dir, now))
    return anomalies.sweep_band_parameters(series, ["metric"], widths, history_lengths)
