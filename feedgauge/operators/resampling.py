"""Bootstrap resampling of a user table without materializing a row per user and replicate.

Users with identical feature values are interchangeable, so they are aggregated into *cells* with a
``weight``. Each replicate then only samples a count per cell. This has exactly the same distribution as
sampling individual users, but its cost scales with the number of cells. Cells are hash-partitioned into
blocks of bounded size, NumPy samples one block at a time, and Spark sums the partial results.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feedgauge.functions.hashing import random_bits
from feedgauge.session import materialize, spread

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 2048
_REPLICATES_PER_TASK = 1000

_Sampler = Callable[[Mapping, np.ndarray], np.ndarray]


def _draw_poisson_counts(block: Mapping, weights: np.ndarray) -> np.ndarray:
    """Draw Poisson(weight) counts per cell, equivalent to summing its users' Poisson(1) weights."""
    rng = np.random.default_rng([block["stream"], block["position"]])
    return rng.poisson(weights, (block["replicates"], len(weights)))


def _draw_multinomial_counts(block: Mapping, weights: np.ndarray) -> np.ndarray:
    """Draw cell counts for this block's share of the sample. All blocks in a pool derive the same allocation."""
    block_weights = np.array(block["block_weights"])
    block_counts = np.random.default_rng(block["stream"]).multinomial(
        block["pool"]["sample_size"],
        block_weights / block_weights.sum(),
        block["replicates"],
    )
    rng = np.random.default_rng([block["stream"], block["position"]])
    return rng.multinomial(
        block_counts[:, block["position"] - 1], weights / weights.sum()
    )


def _build_blocks(
    cells: DataFrame, by: Sequence[str], features: Mapping[str, Column]
) -> DataFrame:
    """Return one row per block with its sorted cells, its 1-based position and all block weights in its pool."""
    cell_array = array(
        *[column.cast("double") for column in (col("weight"), *features.values())]
    )
    packed_cells = materialize(
        cells.filter(col("weight") > 0).select(
            struct(*by).alias("pool"), "weight", cell_array.alias("cell")
        )
    )
    blocks_per_pool = packed_cells.groupBy("pool").agg(
        ceil(count("*") / BLOCK_CELLS).alias("blocks")
    )
    blocks = (
        packed_cells.join(blocks_per_pool, "pool")
        .groupBy("pool", pmod(xxhash64("cell"), "blocks").alias("block"))
        .agg(
            F.sum("weight").cast("double").alias("weight"),
            sort_array(collect_list("cell")).alias("cells"),
        )
    )
    ordered_window = Window.partitionBy("pool").orderBy("block")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Leave the cells out of the window, so only a pool's block weights are shuffled to a single task.
    block_metadata = blocks.select(
        "pool",
        "block",
        row_number().over(ordered_window).alias("position"),
        collect_list("weight").over(unbounded_window).alias("block_weights"),
    )
    return blocks.join(block_metadata, ["pool", "block"]).select(
        "pool", "cells", "position", "block_weights"
    )


def _compute_replicate_sums(
    cells: DataFrame,
    by: Sequence[str],
    features: Mapping[str, Column],
    replicates: int,
    seed: int,
    sampler: _Sampler,
) -> DataFrame:
    if replicates < 1:
        raise ValueError("at least one replicate is needed")
    names = list(features)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.drop_columns(["cells"]).to_pylist()):
                cell_matrix = (
                    batch["cells"][i]
                    .values.flatten()
                    .to_numpy()
                    .reshape(-1, len(names) + 1)
                )
                sums = np.einsum(
                    "rc,cf->fr", sampler(block, cell_matrix[:, 0]), cell_matrix[:, 1:]
                )
                reps = block["first_rep"] + np.arange(
                    block["replicates"], dtype=np.int32
                )
                yield pa.record_batch(
                    [batch["pool"].take([i] * len(reps)), reps, *sums],
                    ["pool", "rep", *names],
                )

    first_reps = explode(sequence(lit(1), lit(replicates), lit(_REPLICATES_PER_TASK)))
    tasks = (
        _build_blocks(cells, by, features)
        .withColumn("first_rep", first_reps)
        .withColumn(
            "replicates",
            least(replicates + 1 - col("first_rep"), lit(_REPLICATES_PER_TASK)),
        )
        .withColumn("stream", random_bits(seed, "resampling", "pool", "first_rep"))
    )
    sum_fields = [StructField(name, DoubleType()) for name in names]
    schema = StructType(
        [tasks.schema["pool"], StructField("rep", IntegerType()), *sum_fields]
    )
    partial_sums = (
        spread(tasks, "stream", "position")
        .mapInArrow(sum_blocks, schema)
        .select("pool.*", "rep", *names)
    )
    return partial_sums.groupBy(*by, "rep").agg(
        *[F.sum(name).alias(name) for name in names]
    )


def compute_poisson_sums(
    cells: DataFrame,
    by: Sequence[str],
    features: Mapping[str, Column],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sum each feature per group and ``rep``, giving every user an independent Poisson(1) weight."""
    return _compute_replicate_sums(
        cells, by, features, replicates, seed, _draw_poisson_counts
    )


def compute_multinomial_sums(
    cells: DataFrame,
    by: Sequence[str],
    features: Mapping[str, Column],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sum each feature per group and ``rep`` over ``sample_size`` draws with replacement.

    ``sample_size`` is a column of ``cells``. A cell's sampling probability is proportional to its weight.
    """
    return _compute_replicate_sums(
        cells,
        [*by, "sample_size"],
        features,
        replicates,
        seed,
        _draw_multinomial_counts,
    )
