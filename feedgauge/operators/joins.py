"""Size-checked broadcast joins and date range joins between event logs and small tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, unix_date

from feedgauge.functions.dates import covering_day_spans

MAX_BROADCAST_ROWS = 200_000
_BIN_DAYS = 32


def broadcast_if_within_limit(df: DataFrame, row_bound: int) -> DataFrame:
    """Add a broadcast hint if ``row_bound``, an upper bound on the row count, is within ``MAX_BROADCAST_ROWS``.

    Otherwise, hint a sort-merge join so that adaptive query execution can split skewed partitions.
    """
    return df.hint("broadcast" if row_bound <= MAX_BROADCAST_ROWS else "merge")


def _date_bin(day: str) -> Column:
    return floor(unix_date(day) / _BIN_DAYS)


class DateRanges:
    """Inclusive ``start_date`` to ``end_date`` ranges, with statistics precomputed for joining events.

    Ranges may overlap; those that end before they start are treated as empty. Each range is exploded into
    the coarse date bins it overlaps, turning the range join into an equi-join that only compares events
    with nearby ranges.
    """

    def __init__(self, periods: DataFrame):
        self._periods = periods.filter(col("start_date") <= col("end_date"))
        # Only one row per start-date bin is collected, so the result size is bounded by the date span.
        bin_stats = (
            self._periods.groupBy(_date_bin("start_date"))
            .agg(
                F.sum(_date_bin("end_date") - _date_bin("start_date") + 1).alias(
                    "listed"
                ),
                F.min(unix_date("start_date")).alias("first"),
                F.max(unix_date("end_date")).alias("last"),
            )
            .collect()
        )
        self.row_bound = sum(row.listed for row in bin_stats)
        self._spans = [(row.first, row.last) for row in bin_stats]

    def covers(self) -> Column:
        """Return a scan filter that covers all date ranges and skips large gaps between them."""
        return covering_day_spans(self._spans)

    def match(self, events: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Join each event to every range that contains its ``event_date`` and matches the join keys in ``on``."""
        bins = explode(sequence(_date_bin("start_date"), _date_bin("end_date")))
        binned_periods = broadcast_if_within_limit(
            self._periods.withColumn("date_bin", bins), self.row_bound
        )
        return (
            events.withColumn("date_bin", _date_bin("event_date"))
            .join(binned_periods, [*on, "date_bin"])
            .filter(col("event_date").between(col("start_date"), col("end_date")))
            .drop("date_bin")
        )
