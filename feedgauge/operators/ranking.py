"""Ranks, row numbers and exact quantiles of groups that are too large to sort in one task.

Rows are first aggregated by value, so even a heavily skewed value becomes a single row. The result is
range-partitioned into shards that are sorted in parallel, each offset by the weight of preceding shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    struct,
    when,
    xxhash64,
)

from feedgauge.operators.joins import broadcast_if_within_limit
from feedgauge.session import materialize

COMMON_VALUES = 20_000

_RANGES_PER_E_FOLD = 1024
_NUMBERING_SHARDS = 16_384


def top(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` with a 1-based ``place``. No task retains more rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def _add_running_weight(
    df: DataFrame, by: Sequence[str], shard: Column, order_by: str, weight: Column
) -> DataFrame:
    # Use one struct as the join key and window partition key, so null keys match and both steps share a shuffle.
    sharded = materialize(df.withColumn("shard", struct(*by, shard.alias("shard_no"))))
    group_window = Window.partitionBy(*[col("shard")[key] for key in by])
    offsets = (
        sharded.groupBy("shard")
        .agg(F.sum(weight).alias("weight"))
        .select(
            "shard",
            (
                F.sum("weight").over(group_window.orderBy("shard.shard_no"))
                - col("weight")
            ).alias("shard_offset"),
            F.sum("weight").over(group_window).alias("group_weight"),
        )
    )
    local_offset = (
        F.sum(weight).over(Window.partitionBy("shard").orderBy(order_by)) - weight
    )
    ranked = sharded.join(offsets, "shard").withColumn(
        "weight_below", col("shard_offset") + local_offset
    )
    return ranked.drop("shard", "shard_offset")


def add_cumulative_weights(
    value_counts: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``weight_below`` (total weight of the group's smaller values) and ``group_weight`` (the group total).

    ``value_counts`` has one row per group and distinct value. Shards are fixed logarithmic value ranges,
    so they need no sampling pass, and their number is bounded by the range of a double.
    """
    shard = floor(signum(value) * log1p(F.abs(value)) * _RANGES_PER_E_FOLD)
    return _add_running_weight(value_counts, by, shard, value, col(weight))


def contains_percentile(percentile: Column | int, weight: str) -> Column:
    """Return whether a row's cumulative weight range covers zero-based position ``floor(percentile * n / 100)``."""
    group_weight = col("group_weight")
    weight_below = col("weight_below")
    position = least(
        call_function("div", group_weight * percentile, lit(100)), group_weight - 1
    )
    return (weight_below <= position) & (position < weight_below + col(weight))


def interpolated_quantile(quantile: float, value: str, weight: str) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of a group with cumulative weights."""
    position = (col("group_weight") - 1) * quantile
    weight_below = col("weight_below")
    lower, upper = (
        F.max(
            when(
                (weight_below <= rank) & (rank < weight_below + col(weight)), col(value)
            )
        )
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's exact value at each percentile, with its count of non-null values as ``users``."""
    value_counts = df.filter(col(value).isNotNull()).groupBy(*by, value).count()
    return (
        add_cumulative_weights(value_counts, by, value, "count")
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(contains_percentile(col("percentile"), "count"))
        .select(*by, "percentile", col("group_weight").alias("users"), value)
    )


def add_midranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``ties`` (number of rows with the same value) and ``midrank`` (their mean rank), dropping null values.

    The ranks of a fixed number of the most common values are broadcast, so most rows are never shuffled.
    The remaining rows are joined by value, and none of those values is frequent enough to cause skew.
    """
    key = struct(*by, value).alias("rank_key")
    keyed = materialize(df.filter(col(value).isNotNull())).select("*", key)
    counts = keyed.groupBy(*by, value).agg(count("*").alias("ties"))
    midrank = col("weight_below") + (col("ties") + 1) / 2
    ranks = materialize(
        add_cumulative_weights(counts, by, value, "ties").select(
            key, "ties", midrank.alias("midrank")
        )
    )
    hot_keys = broadcast_if_within_limit(
        ranks.orderBy(desc("ties"), "rank_key").limit(COMMON_VALUES), COMMON_VALUES
    )
    remaining_rows = keyed.join(hot_keys, "rank_key", "left_anti")
    return (
        keyed.join(hot_keys, "rank_key")
        .union(remaining_rows.join(ranks, "rank_key"))
        .drop("rank_key")
    )


def add_row_numbers(df: DataFrame, id_col: str) -> DataFrame:
    """Add a consecutive, zero-based ``row_no``. The order is arbitrary but depends only on the unique ``id_col``."""
    numbered = _add_running_weight(
        df, (), pmod(xxhash64(id_col), _NUMBERING_SHARDS), id_col, lit(1)
    )
    return numbered.select(*df.columns, col("weight_below").alias("row_no"))
