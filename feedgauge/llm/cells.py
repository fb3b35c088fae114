"""Partition bucket members into bounded-size cells and compare their shingle sets exactly.

A *member* is a ``node`` with its ``n_shingles`` and a component ``label``. Members with the same label are
already known to be connected, so only members with different labels need to be compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feedgauge.llm.components import label_components
from feedgauge.llm.minmax import intersection_sizes
from feedgauge.llm.tables import prepare_lookup
from feedgauge.session import materialize

_MEMBER_COLUMNS = ("node", "n_shingles", "label")
# Buckets that need more blocks than this are split by rare shingles before their blocks are paired.
_HOT_CELL_BLOCKS = 2
_SMALL_BLOCK = 64
# Sentinel group id for ``guest`` members. Node ids are non-negative, so it cannot collide with a label.
_GUESTS = -1


@dataclass(frozen=True)
class CellLinker:
    """Link sets with Jaccard similarity of at least ``share``. ``docs`` and ``shingles`` set the block capacity."""

    share: Fraction
    docs: int
    shingles: int

    def extent(self) -> list[Column]:
        """Return the group size aggregates ``members`` (row count) and ``load`` (size in units of full blocks)."""
        load = least(
            greatest(col("n_shingles") / self.shingles, lit(1 / self.docs)), lit(1.0)
        )
        return [count("*").alias("members"), F.sum(load).alias("load")]

    @staticmethod
    def blocks(n_members: Column | None = None, load: Column | None = None) -> Column:
        """Return the number of blocks for a group, or a subset of it, given its :meth:`extent`.

        Until blocks reach capacity, block size and block count both grow with the square root of the group size,
        so even a group of a few thousand members is distributed across many tasks.
        """
        n_members, load = (
            (col("members"), col("load")) if n_members is None else (n_members, load)
        )
        block_size = greatest(sqrt("members"), lit(_SMALL_BLOCK))
        return greatest(ceil(n_members / block_size), ceil(load), lit(1))

    @staticmethod
    def block(n_blocks: Column | str) -> Column:
        """Hash a node to one of ``n_blocks`` blocks."""
        return pmod(xxhash64("node"), n_blocks)

    def label(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Label each ``node`` with a representative of its component within the ``cell``, preferring ``leader``."""
        threshold = self.share

        def label_cell(cell: pa.Table) -> pa.Table:
            nodes = cell["node"].to_numpy()
            cell = cell.take(np.lexsort((nodes, nodes != cell["leader"].to_numpy())))
            shingles = cell["shingles"].combine_chunks()
            sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
            overlaps = intersection_sizes(shingles.flatten().to_numpy(), sizes)
            adjacency = (
                overlaps * threshold.denominator
                >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
            )
            return cell.select(["cell", "node"]).append_column(
                "label", cell["node"].take(label_components(adjacency))
            )

        grouped = (
            assignments.join(shingle_sets, "node")
            .select("cell", "leader", "node", "shingles")
            .groupBy("cell")
        )
        return grouped.applyInArrow(label_cell, "cell long, node long, label long")

    def seats(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Assign ``members`` to cells so that every similar pair in a ``bucket`` with different labels shares a cell.

        ``members`` must also include ``smallest``, the minimum set size in each member's bucket.
        """
        candidates = self._able_to_match(members, shingle_sets)
        hot_buckets = prepare_lookup(
            candidates.groupBy("bucket")
            .agg(*self.extent())
            .filter(self.blocks() > _HOT_CELL_BLOCKS)
        )
        regular_members = candidates.join(
            hot_buckets, "bucket", "left_anti"
        ).withColumn("guest", lit(False))
        hot_members = prepare_lookup(
            candidates.join(hot_buckets, "bucket", "left_semi")
            .select(*_MEMBER_COLUMNS)
            .distinct()
        )
        return self._tiles(
            materialize(
                regular_members.unionByName(
                    self._by_rare_shingles(shingle_sets.join(hot_members, "node"))
                )
            )
        )

    def _able_to_match(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Prune members that cannot reach the threshold even if all of their non-unique shingles match."""
        unique_counts = (
            shingle_sets.join(prepare_lookup(members.select("node").distinct()), "node")
            .select("node", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("holders"), F.min("node").alias("node"))
            .filter(col("holders") == 1)
            .groupBy("node")
            .agg(count("*").alias("own"))
        )
        size = col("n_shingles")
        max_overlap = size - coalesce("own", lit(0))
        min_union = size + greatest(col("smallest") - max_overlap, lit(0))
        can_match = (
            max_overlap * self.share.denominator >= min_union * self.share.numerator
        )
        return materialize(
            members.join(prepare_lookup(unique_counts), "node", "left")
            .filter(can_match)
            .select("bucket", *_MEMBER_COLUMNS)
        )

    def _prefixes(self, members: DataFrame) -> DataFrame:
        """Return each member's prefix: shingles that can be the rarest shared with a match of size at most ``reach``.

        Two sets share nothing before their rarest common shingle, so the suffix length ``left`` bounds the overlap.
        """
        exploded = members.select(
            *_MEMBER_COLUMNS, explode("shingles").alias("shingle")
        )
        shared_shingles = prepare_lookup(
            exploded.groupBy("shingle").count().filter(col("count") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        suffix_len, size, (numer, denom) = (
            col("left"),
            col("n_shingles"),
            self.share.as_integer_ratio(),
        )
        return materialize(
            exploded.join(shared_shingles, "shingle")
            .withColumn("left", row_number().over(frequency_window).cast("long"))
            .filter(suffix_len * denom >= size * numer)
            .select(
                *_MEMBER_COLUMNS,
                "shingle",
                (floor(suffix_len * (numer + denom) / numer) - size).alias("reach"),
            )
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket by prefix shingle, preserving every similar pair while separating copies with unrelated edits.

        At a pair's rarest common shingle, the smaller set has a ``reach`` of at least its own size, which puts it
        on the index side. Members with a lower ``reach`` are probe-only (``guest``). Each shingle therefore gets
        two buckets: ``hosts`` for indexed members, and ``visits`` for probes and the indexed members they can match.
        """
        prefixes = self._prefixes(members)
        size = col("n_shingles")
        max_match_size = col("reach")
        is_probe = max_match_size < size
        min_indexed_size = F.min(when(~is_probe, size))
        max_probe_bound = F.max(when(is_probe, max_match_size))
        shingle_stats = prefixes.groupBy("shingle").agg(
            min_indexed_size.alias("low"),
            max_probe_bound.alias("high"),
            (F.min("label") != F.max("label")).alias("open"),
        )
        passes_size_filter = when(is_probe, max_match_size >= col("low")).otherwise(
            size <= col("high")
        )
        sides = array_compact(
            array(when(~is_probe, "hosts"), when(passes_size_filter, "visits"))
        )
        return (
            prefixes.join(prepare_lookup(shingle_stats.filter("open")), "shingle")
            .withColumn("side", explode(sides))
            .select(
                xxhash64("shingle", "side").alias("bucket"),
                *_MEMBER_COLUMNS,
                is_probe.alias("guest"),
            )
        )

    def _layouts(self, members: DataFrame) -> DataFrame:
        """For each multi-label bucket, pick the main group and count blocks for it and for the remaining members.

        The main group is the largest that needs no internal comparisons: members with the same label, or the
        probe-only members. Buckets with identical membership are deduplicated.
        """
        is_label_group = col("party") != _GUESTS
        main_group = col("main")
        size_cols = ("members", "load")
        return (
            members.withColumn(
                "party",
                explode(array_compact(array("label", when(col("guest"), _GUESTS)))),
            )
            .groupBy("bucket", "party")
            .agg(*self.extent(), bit_xor(xxhash64("node", "party")).alias("roster"))
            .groupBy("bucket")
            .agg(
                F.max(struct("load", "members", "party")).alias("main"),
                *(
                    F.sum(when(is_label_group, col(name))).alias(name)
                    for name in size_cols
                ),
                struct(
                    count_if(is_label_group).alias("labels"),
                    F.max("party"),
                    bit_xor("roster"),
                ).alias("roster"),
            )
            .filter(col("roster.labels") > 1)
            .groupBy("roster")
            .agg(F.min(struct("bucket", "main", *size_cols)).alias("chosen"))
            .select("chosen.*")
            .select(
                "bucket",
                col("main.party").alias("leader"),
                self.blocks(
                    *(col(name) - main_group[name] for name in size_cols)
                ).alias("strays"),
                self.blocks(*(main_group[name] for name in size_cols)).alias("mains"),
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to cells, one per block pair (i, j) with i non-main. Non-main blocks are numbered first."""
        n_other_blocks = col("strays")
        block = col("block")
        main_group_id = col("leader")
        is_main = when(main_group_id == _GUESTS, col("guest")).otherwise(
            col("label") == main_group_id
        )
        paired_blocks = sequence(
            lit(0).cast("long"),
            when(is_main, n_other_blocks).otherwise(n_other_blocks + col("mains")) - 1,
        )
        return (
            members.join(prepare_lookup(self._layouts(members)), "bucket")
            .withColumn(
                "block",
                when(is_main, n_other_blocks + self.block("mains")).otherwise(
                    self.block(n_other_blocks)
                ),
            )
            .withColumn("partner", explode(paired_blocks))
            .filter(col("partner") != block)
            .select(
                "node",
                "leader",
                xxhash64("bucket", sort_array(array(block, "partner"))).alias("cell"),
            )
        )
