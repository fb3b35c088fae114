"""UTC date arithmetic and date filters that support Parquet predicate pushdown."""

from __future__ import annotations

import heapq
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    trunc,
    unix_date,
    unix_seconds,
)

DAY_SECONDS = 86_400
QUARTER_HOUR_SECONDS = 900
GRAINS = ("day", "week", "month")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MAX_SKIPPED_GAPS = 15


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Truncate a timestamp to whole seconds and add ``seconds``."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def quarter_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its 15-minute interval."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / QUARTER_HOUR_SECONDS) * QUARTER_HOUR_SECONDS
    )


def quarter_hour_end(start: Column | str) -> Column:
    """Return the exclusive end of the 15-minute interval that begins at ``start``."""
    return add_seconds(start, QUARTER_HOUR_SECONDS)


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:MM``."""
    minute_of_day = floor(pmod(unix_seconds(timestamp), DAY_SECONDS) / 60)
    return format_string("%02d:%02d", floor(minute_of_day / 60), minute_of_day % 60)


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate ``day`` to the start of its day, week (Monday) or month. Return null for grain ``all``."""
    if grain == "all":
        return lit(None).cast("date")
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return to_date(day) if grain == "day" else trunc(day, grain)


def explode_periods(day: Column | str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    return inline(
        array(
            *[
                struct(
                    lit(g).alias("grain"), period_start(day, g).alias("period_start")
                )
                for g in grains
            ]
        )
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_midnight(day: date) -> datetime:
    """Return the datetime of 00:00 UTC on ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return timestamp_micros(lit((as_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def between_days(start_date: date | None, end_date: date | None) -> Column:
    """Match log rows from ``start_date`` to ``end_date`` inclusive; ``None`` leaves that side unbounded.

    The bounds are applied twice: on ``time`` to skip row groups, and on ``event_date`` to prune partitions.
    """
    predicate = lit(True)
    if start_date is not None:
        predicate &= (col("time") >= day_start(lit(start_date))) & (
            col("event_date") >= start_date
        )
    if end_date is not None:
        predicate &= (col("time") < day_start(date_add(lit(end_date), 1))) & (
            col("event_date") <= end_date
        )
    return predicate


def before_day(day: date) -> Column:
    """Match log rows dated strictly before ``day``."""
    return between_days(None, day - timedelta(days=1))


def trailing_days(run_date: date, days: int) -> Column:
    """Match log rows in the ``days`` complete days before ``run_date``."""
    return between_days(run_date - timedelta(days=days), run_date - timedelta(days=1))


def covering_day_spans(spans: Collection[tuple[int, int]]) -> Column:
    """Build a predicate covering inclusive epoch-day spans. Only the longest gaps between spans are excluded."""
    if not spans:
        return lit(False)
    starts, ends = (sorted(endpoints) for endpoints in zip(*spans))
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
    skipped_gaps = sorted(
        heapq.nlargest(_MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        date_from_unix_date(lit(day))
        for day in (starts[0], *chain(*skipped_gaps), ends[-1])
    ]
    time_predicate = date_predicate = lit(False)
    for start, end in zip(bounds[::2], bounds[1::2]):
        time_predicate |= (col("time") >= day_start(start)) & (
            col("time") < day_start(date_add(end, 1))
        )
        date_predicate |= col("event_date").between(start, end)
    # Spark pushes down an OR only if every operand can be pushed down, so each column gets its own predicate.
    return time_predicate & date_predicate


def on_days(days: Collection[date]) -> Column:
    """Match log rows dated on any of ``days``."""
    epoch_days = [(day - _EPOCH.date()).days for day in days]
    return covering_day_spans(list(zip(epoch_days, epoch_days))) & col(
        "event_date"
    ).isin(list(days))


def between_times(start: datetime | None, end: datetime) -> Column:
    """Match log rows from ``start`` (inclusive) to ``end`` (exclusive)."""
    predicate = (col("time") < timestamp_literal(end)) & (
        col("event_date") <= as_utc(end).date()
    )
    if start is not None:
        predicate &= (col("time") >= timestamp_literal(start)) & (
            col("event_date") >= as_utc(start).date()
        )
    return predicate


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date`` inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
