"""15-minute metrics and anomaly detection based on the interquartile range (IQR).

A point's *raw band* extends ``width`` IQRs beyond the quartiles of the preceding ``history`` points.
Its *band* is a moving average of the raw bands. Alerts use a trailing average, so a backfill produces
the same results as the live run. Window functions run over aggregated series, whose length depends
on the time range (35,040 points a year) rather than on event volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from feedgauge.functions.columns import unpivot_metrics, explode_rows, total, totals
from feedgauge.functions.dates import (
    DAY_SECONDS,
    QUARTER_HOUR_SECONDS,
    add_seconds,
    as_utc,
    format_utc_time,
    day_start,
    timestamp_literal,
    utc_midnight,
    quarter_hour_start,
    quarter_hour_end,
    utc_date,
)
from feedgauge.functions.events import ctr
from feedgauge.operators.events import FEED_SERVICE
from feedgauge.session import materialize, spread

PLATFORMS = ("Android", "iOS")
TOLERANCE = 1e-9


@dataclass(frozen=True)
class BandConfig:
    """Anomaly band settings: the IQR multiplier (``width``) and the number of lookback points (``history``)."""

    width: float = 3
    history: int = 5

    def __post_init__(self):
        if self.history < 1 or self.width < 0:
            raise ValueError(
                "a band needs at least one point of history and a non-negative width"
            )

    @property
    def smoothing(self) -> int:
        """Number of preceding raw bands averaged with the current one."""
        return self.history // 2

    @property
    def memory(self) -> int:
        """Total number of preceding points used to evaluate a point."""
        return self.history + self.smoothing


def current_bucket_start(now: datetime) -> datetime:
    """Return the start of the 15-minute bucket containing ``now``."""
    now = as_utc(now)
    return now.replace(minute=now.minute - now.minute % 15, second=0, microsecond=0)


def monitoring_window(now: datetime) -> tuple[datetime, datetime]:
    """Return an alert run's time range, from the start of yesterday to the start of the current bucket."""
    end = current_bucket_start(now)
    return utc_midnight(end.date() - timedelta(days=1)), end


def service_counts() -> list[Column]:
    """Return the ``views``, ``likes`` and ``mess`` aggregates, null where they do not apply to the service."""
    is_feed = col("service") == FEED_SERVICE
    return [
        when(is_feed, total("views")).alias("views"),
        when(is_feed, total("likes")).alias("likes"),
        when(~is_feed, total("messages")).alias("mess"),
    ]


def service_buckets(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct users and events per service and non-empty 15-minute bucket."""
    buckets = events.groupBy(*by, "service", quarter_hour_start("time").alias("ts"))
    return buckets.agg(count_distinct("user_id").alias("users"), *service_counts())


def _metrics() -> dict[str, Column]:
    """Return expressions for the six monitored metrics over :func:`service_buckets` rows, null where undefined."""
    is_feed = col("service") == FEED_SERVICE
    return {
        "users_feed": when(is_feed, col("users")),
        "views": col("views"),
        "likes": col("likes"),
        "ctr": ctr(),
        "users_mess": when(~is_feed, col("users")),
        "mess": col("mess"),
    }


def metric_series(
    buckets: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the output of :func:`service_buckets` into ``(metric, ts, value)`` rows."""
    metric_exprs = _metrics()
    points = buckets.withColumns(metric_exprs).select(
        *by, "ts", unpivot_metrics(metrics or list(metric_exprs))
    )
    return points.filter(col("value").isNotNull()).select(*by, "metric", "ts", "value")


def fill_gaps(buckets: DataFrame, end: datetime) -> DataFrame:
    """Return one row of metrics per 15 minutes from the first bucket up to ``end``, filling missing counts with 0."""
    metrics = _metrics()
    observed = materialize(
        buckets.groupBy("ts").agg(
            *[F.max(value).alias(name) for name, value in metrics.items()]
        )
    )
    days = observed.agg(F.min("ts").alias("first")).withColumn(
        "event_date",
        explode(sequence(utc_date("first"), utc_date(timestamp_literal(end)))),
    )
    offsets = explode(sequence(lit(0), lit(DAY_SECONDS - 1), lit(QUARTER_HOUR_SECONDS)))
    time_spine = (
        spread(days, "event_date")
        .withColumn("offset", offsets)
        .withColumn("ts", add_seconds(day_start("event_date"), col("offset")))
        .filter((col("ts") >= col("first")) & (col("ts") < timestamp_literal(end)))
        .select("ts", "event_date", format_utc_time("ts").alias("hm"))
    )
    return time_spine.join(observed, "ts", "left").fillna(
        0, [name for name in metrics if name != "ctr"]
    )


def gap_filled_series(buckets: DataFrame, end: datetime) -> DataFrame:
    """Unpivot the output of :func:`fill_gaps`, so an outage appears as a drop to 0 rather than as missing rows."""
    points = fill_gaps(buckets, end).select("ts", unpivot_metrics(list(_metrics())))
    return points.filter(col("value").isNotNull()).select("metric", "ts", "value")


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ts")


def with_quartiles(series: DataFrame, keys: Sequence[str], history: int) -> DataFrame:
    """Add ``q25`` and ``q75``, interpolated over the previous ``history`` values; null until all of them exist."""
    lags = [
        lag("value", offset).over(_time_ordered_window(keys))
        for offset in range(1, history + 1)
    ]
    recent = col("recent")

    def quantile(probability: float) -> Column:
        position = probability * (history - 1)
        lower = recent[math.floor(position)]
        upper = recent[math.ceil(position)]
        return when(recent[0].isNotNull(), lower + (upper - lower) * (position % 1))

    # Nulls sort first, so a non-null first element means the history is complete.
    with_history = series.withColumn("recent", sort_array(array(*lags)))
    return with_history.withColumns(
        {"q25": quantile(0.25), "q75": quantile(0.75)}
    ).drop("recent")


def _quartile_sums(keys: Sequence[str], behind: int, ahead: int) -> Column:
    window = _time_ordered_window(keys).rowsBetween(-behind, ahead)
    sums = [F.sum(name).over(window).alias(name) for name in ("q25", "q75")]
    return struct(*sums, count("q25").over(window).alias("bands"))


def _band(width: Column | float) -> dict[str, Column]:
    """Average the raw bands in ``sums``, dividing last to avoid precision loss on large counts."""
    q25, q75, band_count = (col(f"sums.{name}") for name in ("q25", "q75", "bands"))
    margin = (q75 - q25) * width
    return {
        "low": try_divide(q25 - margin, band_count),
        "up": try_divide(q75 + margin, band_count),
    }


def _breach_direction() -> Column:
    value = col("value")
    return when(value - col("up") > TOLERANCE, "above").when(
        col("low") - value > TOLERANCE, "below"
    )


def _with_band(
    series: DataFrame, keys: Sequence[str], config: BandConfig, ahead: int
) -> DataFrame:
    quartiles = with_quartiles(spread(series, *keys), keys, config.history)
    return quartiles.withColumn(
        "sums", _quartile_sums(keys, config.smoothing, ahead)
    ).withColumns(_band(config.width))


def chart_bands(
    series: DataFrame, keys: Sequence[str], config: BandConfig = BandConfig()
) -> DataFrame:
    """Add the quartiles and the centred band ``low`` to ``up``. For display only, as it uses future points."""
    return _with_band(series, keys, config, ahead=(config.history - 1) // 2).drop(
        "sums"
    )


def detect_anomalies(
    series: DataFrame, keys: Sequence[str], config: BandConfig = BandConfig()
) -> DataFrame:
    """Add the band, the ``direction`` of a breach, the ``deviation`` from the previous value and ``is_alert``."""
    deviation = F.abs(
        1 - try_divide("value", lag("value").over(_time_ordered_window(keys)))
    )
    evaluated = _with_band(series, keys, config, ahead=0).select(
        *series.columns,
        "low",
        "up",
        _breach_direction().alias("direction"),
        deviation.alias("deviation"),
    )
    return evaluated.withColumn("is_alert", col("direction").isNotNull())


def find_alerts(
    series: DataFrame, keys: Sequence[str], config: BandConfig = BandConfig()
) -> DataFrame:
    """Return the points that :func:`detect_anomalies` flags as outside their band."""
    return detect_anomalies(series, keys, config).filter("is_alert").drop("is_alert")


def get_latest_points(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row of each series."""
    latest = series.groupBy(*keys).agg(
        max_by(struct(*series.columns), "ts").alias("point")
    )
    return latest.select("point.*")


def sweep_band_parameters(
    series: DataFrame,
    keys: Sequence[str],
    widths: Sequence[int],
    histories: Sequence[int],
) -> DataFrame:
    """Count checked points and alerts for each band width ``a`` and history length ``n``, using a single sort."""
    series = spread(series, *keys)
    for history in histories:
        sums = _quartile_sums(keys, BandConfig(history=history).smoothing, 0)
        series = with_quartiles(series, keys, history).withColumn(
            f"sums_{history}", sums
        )
    param_grid = explode_rows(
        {"a": a, "n": n, "sums": col(f"sums_{n}")} for a in widths for n in histories
    )
    return (
        series.select(*keys, "value", param_grid)
        .withColumns(_band(col("a")))
        .groupBy(*keys, "a", "n")
        .agg(
            count("low").alias("points_checked"),
            count_if(_breach_direction() == "above").alias("alerts_above"),
            count_if(_breach_direction() == "below").alias("alerts_below"),
        )
    )


def find_outages(events: DataFrame, platforms: Sequence[str] = PLATFORMS) -> DataFrame:
    """Find gaps between non-empty 15-minute buckets per service and platform, including an ``all`` rollup."""
    known_platform = when(col("os").isin(list(platforms)), col("os"))
    counts = (
        events.groupBy(
            "service",
            known_platform.alias("os"),
            quarter_hour_start("time").alias("ts"),
        )
        .count()
        .withColumn("platform", explode(array_compact(array(lit("all"), "os"))))
        .groupBy("service", "platform", "ts")
        .agg(*totals("count"))
    )
    window = _time_ordered_window(["service", "platform"])
    gap_start = quarter_hour_end(lag("ts").over(window))
    gaps = counts.select(
        "service",
        "platform",
        gap_start.alias("gap_start"),
        col("ts").alias("gap_end"),
        floor(
            (unix_seconds("ts") - unix_seconds(gap_start)) / QUARTER_HOUR_SECONDS
        ).alias("silent_buckets"),
        lag("count").over(window).alias("rows_before"),
        col("count").alias("rows_after"),
    )
    return gaps.filter(col("silent_buckets") > 0)
