"""Grouped histograms of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedgauge.operators.ranking import add_cumulative_weights, interpolated_quantile
from feedgauge.session import materialize


def bin_number(
    value: Column, min_value: Column, max_value: Column, bins: Column
) -> Column:
    """Return the zero-based index of the equal-width bin containing ``value``. The last bin includes ``max_value``."""
    bin_index = floor(try_divide(value - min_value, max_value - min_value) * bins)
    return least(coalesce(bin_index, lit(0)), bins - 1).cast("int").alias("bin_no")


def bin_edges(min_value: Column, max_value: Column, bins: Column) -> list[Column]:
    """Return the ``bin_low`` and ``bin_high`` edges for ``bin_no``."""
    offsets = {"bin_low": 0, "bin_high": 1}
    return [
        (min_value + (col("bin_no") + offset) * (max_value - min_value) / bins).alias(
            name
        )
        for name, offset in offsets.items()
    ]


def _auto_bin_count(sample_size: Column, value_range: Column, iqr: Column) -> Column:
    """Return the Freedman-Diaconis bin count, clamped between Sturges' rule and ``2 * sqrt(n)`` as in NumPy."""
    fd_bins = least(
        2 * sqrt(sample_size),
        try_divide(value_range * F.pow(sample_size, 1 / 3), 2 * iqr),
    )
    return ceil(greatest(log2(sample_size) + 1, fd_bins) - 1e-9)


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int | Column | None = None
) -> DataFrame:
    """Compute the ``frequency`` of ``value_col`` in equal-width bins from min to max, grouped by ``keys``.

    ``bins`` is an integer or an expression over the keys; if null, the bin count is estimated from the data.
    Empty bins are included, a constant sample has one bin, and non-finite values are ignored.
    """
    if isinstance(bins, int) and bins < 1:
        raise ValueError("a histogram needs at least one bin")
    value, min_value, max_value, num_bins = (
        col(name) for name in ("value", "lowest", "highest", "bins")
    )
    # Wrap the keys in a struct to make the join null-safe.
    sample_key = struct(*keys, lit(bins).cast("int").alias("given_bins")).alias(
        "sample"
    )
    finite_values = df.select(
        sample_key, col(value_col).cast("double").alias("value")
    ).filter(F.abs(value) < float("inf"))
    value_counts = materialize(finite_values.groupBy("sample", "value").count())

    iqr = interpolated_quantile(0.75, "value", "count") - interpolated_quantile(
        0.25, "value", "count"
    )
    auto_bins = _auto_bin_count(F.sum("count"), F.max(value) - F.min(value), iqr)
    resolved_bins = when(
        F.max(value) > F.min(value), coalesce("sample.given_bins", auto_bins)
    ).otherwise(1)
    ranges = materialize(
        add_cumulative_weights(value_counts, ["sample"], "value", "count")
        .groupBy("sample")
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            resolved_bins.cast("int").alias("bins"),
        )
    )
    binned_counts = value_counts.join(ranges, "sample").select(
        "*", bin_number(value, min_value, max_value, num_bins)
    )
    all_bins = ranges.withColumn(
        "bin_no", explode(sequence(lit(0), num_bins - 1))
    ).withColumn("count", lit(0))
    return (
        binned_counts.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("sample", "lowest", "highest", "bins", "bin_no")
        .agg(F.sum("count").alias("frequency"))
        .select(
            "sample.*",
            "bin_no",
            "bins",
            *bin_edges(min_value, max_value, num_bins),
            "frequency",
        )
        .drop("given_bins")
    )
