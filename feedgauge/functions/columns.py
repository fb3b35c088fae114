"""Column expression helpers for sums, rounding and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    named_struct,
    rint,
    when,
)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally over only the rows matching ``where``. Return 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def totals(*names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even in double arithmetic, unlike Spark's ``bround``, which converts via a decimal string."""
    return rint(value * 10.0**digits) / 10.0**digits


def floor_steps(value: Column, digits: int) -> Column:
    """Scale ``value`` by ``10 ** digits`` in double arithmetic and floor it to an integer."""
    return floor(value * 10.0**digits)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals."""
    structs = [
        named_struct(*[lit(part) for field in row.items() for part in field])
        for row in rows
    ]
    return inline(array(*structs))


def unpivot_dimensions(
    dimensions: Sequence[str], name: str = "dimension", value: str = "dimension_value"
) -> Column:
    """Unpivot dimension columns into ``(name, value)`` rows, casting values to string."""
    return explode_rows(
        {name: dimension, value: col(dimension).cast("string")}
        for dimension in dimensions
    )


def unpivot_metrics(metrics: Sequence[str]) -> Column:
    """Unpivot metric columns into ``(metric, value)`` rows, casting values to double."""
    return explode_rows(
        {"metric": metric, "value": col(metric).cast("double")} for metric in metrics
    )
