"""Daily time series for forecasting. Series length depends on the date range, not on event volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from feedgauge.functions.columns import totals
from feedgauge.operators.significance import zero_variance_if_constant
from feedgauge.session import spread


def campaign_flag(start: date, end: date) -> Column:
    """Return 1 where ``event_date`` is between ``start`` and ``end`` inclusive, otherwise 0."""
    return col("event_date").between(start, end).cast("int")


def _aggregate_daily_activity(events: DataFrame, by: Sequence[str]) -> DataFrame:
    feed_user = when(col("feed_rows") > 0, col("user_id"))
    daily = events.groupBy(*by, "event_date").agg(
        count_distinct(feed_user).alias("dau"),
        *totals("actions", "messages", "message_rows"),
    )
    return daily.withColumn("total_activity", col("actions") + col("messages"))


def build_app_history(
    events: DataFrame, campaign_start: date, campaign_end: date
) -> DataFrame:
    """Return raw and standardized DAU and activity, with a campaign flag, for days when both services had events."""
    daily = _aggregate_daily_activity(events, ()).filter(
        (col("dau") > 0) & (col("message_rows") > 0)
    )
    history = daily.select(
        "event_date",
        "dau",
        "actions",
        col("messages").alias("actions_mes"),
        "total_activity",
        campaign_flag(campaign_start, campaign_end).alias("anomaly"),
    )
    return standardize(history, (), {"dau_stand": "dau", "act_stand": "total_activity"})


def build_segment_history(
    events: DataFrame, by: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return daily activity (``value``) and ``dau`` per segment over the date range, zero-filling missing days."""
    window = Window.partitionBy(*by).orderBy("event_date")
    # Each active day generates the missing dates after it; the first also generates those before it.
    fill_start = when(
        lag("event_date").over(window).isNull(), lit(start_date)
    ).otherwise(col("event_date"))
    fill_end = coalesce(date_sub(lead("event_date").over(window), 1), lit(end_date))
    # Models are later fitted in these same partitions, so they must not be coalesced even if small.
    active_days = spread(_aggregate_daily_activity(events, by), *by)
    all_days = active_days.withColumn(
        "dates", sequence(fill_start, fill_end)
    ).withColumn("day", explode("dates"))

    def zero_fill(name: str) -> Column:
        return when(col("day") == col("event_date"), col(name)).otherwise(0)

    return all_days.select(
        *by,
        col("day").alias("event_date"),
        zero_fill("total_activity").alias("value"),
        zero_fill("dau").alias("dau"),
    )


def mean_and_stddev(value: str, by: Sequence[str]) -> tuple[Column, Column]:
    """Return window expressions for each series' mean and sample standard deviation (0 if constant)."""
    window = Window.partitionBy(*by)
    stddev = zero_variance_if_constant(
        *(agg_fn(value).over(window) for agg_fn in (stddev_samp, F.min, F.max))
    )
    return avg(value).over(window), stddev


def standardize(
    series: DataFrame, by: Sequence[str], score_cols: Mapping[str, str]
) -> DataFrame:
    """Add z-scores (null for a constant series). ``score_cols`` maps output names to source columns."""
    z_scores = {}
    for output_col, source_col in score_cols.items():
        mean, stddev = mean_and_stddev(source_col, by)
        z_scores[output_col] = try_divide(col(source_col) - mean, stddev)
    return series.withColumns(z_scores)


def destandardize(
    df: DataFrame, score_cols: Sequence[str], mean_col: str, stddev_col: str
) -> DataFrame:
    """Convert z-score columns back to their original scale."""
    return df.withColumns(
        {name: col(name) * col(stddev_col) + col(mean_col) for name in score_cols}
    )
