"""Near-duplicate detection using LSH on min-max signatures, with exact verification on full shingle sets.

1. Collapse all documents with the same shingle set into one node.
2. Assign every node with a bucket collision to one bounded-size cell, with a leader from its largest bucket.
   Each cell compares its members exactly and labels them. This resolves small clusters and links most of
   a very large cluster to its leader in linear time.
3. A bucket is unresolved if its members span different cells and have different labels. Prune members with too
   many unique shingles to match any other, and split oversized buckets by their members' rarest shingles.
   Compare the remainder block by block. These operations are exact, so no candidate link is lost.
4. Merge the labels from both passes into connected components.

Cells return labels rather than pairs, and cell size does not grow with cluster size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from feedgauge.llm.batches import to_list_array, make_text_udf
from feedgauge.llm.cells import CellLinker
from feedgauge.llm.components import connected_components
from feedgauge.llm.minmax import band_keys, shingle_sets, compute_signatures
from feedgauge.llm.tables import DOC_KEY, join_documents, prepare_lookup, text_key
from feedgauge.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    LSH misses a pair with similarity s with probability ``(1 - s ** band_rows) ** bands``, or 3 in 10 million
    at 0.85 with the defaults. A block holds up to about ``block_docs`` sets or ``block_shingles`` shingles.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_docs: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.bands % 2:
            raise ValueError(
                "threshold must be above 0 and at most 1, and bands must be even"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as a fraction, so that rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


def _compute_sketches(rule: SimilarityConfig, texts: pa.Array) -> dict[str, object]:
    sets = shingle_sets(texts, rule.shingle_words)
    bucket_keys = band_keys(
        compute_signatures(sets, rule.bands * rule.band_rows // 2), rule.bands
    )
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "set_key": [
            hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets
        ],
        "buckets": to_list_array(bucket_keys.ravel(), np.full(len(sets), rule.bands)),
    }


def _compute_shingles(rule: SimilarityConfig, texts: pa.Array) -> dict[str, object]:
    sets = shingle_sets(texts, rule.shingle_words)
    return {
        "shingles": to_list_array(
            np.concatenate(sets).view(np.int64),
            np.array([len(hashes) for hashes in sets]),
        )
    }


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its first document's key. Materialized for stable ids."""
    first_doc = F.min(
        struct(isnull("doc_id"), *DOC_KEY, "n_shingles", "buckets")
    ).alias("first")
    sets = sketches.filter(col("n_shingles") > 0).groupBy("set_key").agg(first_doc)
    fields = (col(f"first.{name}") for name in (*DOC_KEY, "n_shingles", "buckets"))
    return materialize(
        sets.select(monotonically_increasing_id().alias("node"), "set_key", *fields)
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple nodes, with the bucket size as ``population``."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("population"))
        .filter(col("population") > 1)
    )
    return materialize(entries.join(prepare_lookup(shared_buckets), "bucket"))


def _assign_cells(collisions: DataFrame, linker: CellLinker) -> DataFrame:
    """Assign a ``leader`` and a ``cell`` to each colliding node.

    A node's leader is the member of its buckets with the most collisions. Among copies of a text, this is
    the original or a close copy, which most of the others are linked to.
    """
    centrality = collisions.groupBy("node").agg(
        F.sum(col("population") - 1).alias("centrality")
    )
    most_central = F.max(struct("centrality", "node")).alias("best")
    bucket_leaders = (
        collisions.join(prepare_lookup(centrality), "node")
        .groupBy("bucket")
        .agg(most_central)
    )
    node_leaders = materialize(
        collisions.join(prepare_lookup(bucket_leaders), "bucket")
        .groupBy("node", "n_shingles")
        .agg(F.max("best")["node"].alias("leader"))
    )
    blocks = (
        node_leaders.groupBy("leader")
        .agg(*linker.extent())
        .select("leader", linker.blocks().alias("blocks"))
    )
    cell = xxhash64("leader", linker.block("blocks")).alias("cell")
    return materialize(
        node_leaders.join(prepare_lookup(blocks), "leader").select(
            "node", "leader", cell
        )
    )


def _unresolved_buckets(collisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled members of buckets that may have undetected links, with their ``smallest`` set size."""
    members = collisions.join(labels, "node")
    is_unresolved = (F.min("cell") != F.max("cell")) & (
        F.min("label") != F.max("label")
    )
    buckets = members.groupBy("bucket").agg(
        is_unresolved.alias("open"), F.min("n_shingles").alias("smallest")
    )
    unresolved = prepare_lookup(buckets.filter("open").drop("open"))
    return materialize(
        members.join(unresolved, "bucket").select(
            "bucket", "node", "label", "n_shingles", "smallest"
        )
    )


def _links(docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return (``node``, ``label``) edges that span the connected components of all verified links."""
    collisions = _find_bucket_collisions(nodes)
    linker = CellLinker(rule.share, rule.block_docs, rule.block_shingles)
    node_cells = _assign_cells(collisions, linker)
    candidates = prepare_lookup(
        nodes.join(node_cells, "node", "left_semi").select("node", *DOC_KEY)
    )
    shingles_udf = make_text_udf(
        partial(_compute_shingles, rule), "shingles array<long>"
    )
    texts = (
        join_documents(docs, candidates, "inner")
        .select("found.node", "doc.text")
        .dropDuplicates(["node"])
    )
    sets = materialize(
        texts.select("node", shingles_udf("text")["shingles"].alias("shingles"))
    )

    cell_members = node_cells.unionByName(
        node_cells.withColumn("node", col("leader"))
    ).distinct()
    first_pass = materialize(linker.label(cell_members, sets))
    unresolved = _unresolved_buckets(
        collisions,
        prepare_lookup(first_pass.join(node_cells, ["node", "cell"], "left_semi")),
    )
    return first_pass.unionByName(
        linker.label(linker.seats(unresolved, sets), sets)
    ).select("node", "label")


def _assign_components(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each input row's document key, ``n_shingles``, ``component_id`` and component ``root`` node."""
    sketch_udf = make_text_udf(
        partial(_compute_sketches, rule),
        "n_shingles long, set_key binary, buckets array<long>",
    )
    with_sketch = docs.select("doc_id", text_key(), sketch_udf("text").alias("sketch"))
    sketches = materialize(with_sketch.select(*DOC_KEY, "sketch.*"))
    nodes = _distinct_sets(sketches)
    roots = connected_components(_links(docs, nodes, rule))
    roots = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    linked = materialize(
        nodes.join(prepare_lookup(roots), "node").select("node", "root", "doc_id")
    )
    component_ids = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    node_lookup = prepare_lookup(
        linked.join(prepare_lookup(component_ids), "root").drop("doc_id")
    )
    component = coalesce("component_id", "doc_id").alias("component_id")
    root = coalesce("root", "node")
    set_lookup = materialize(
        nodes.join(node_lookup, "node", "left").select(
            "set_key", component, root.alias("root")
        )
    )
    return sketches.join(set_lookup, "set_key", "left").select(
        *DOC_KEY, "n_shingles", component, "root"
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Every row whose id equals its ``component_id`` is kept, even if the id is repeated. Text is split on ASCII
    whitespace and ASCII-lowercased. A text that is null or has no words is never linked.
    Null ids are ignored for the minimum; a component with only null ids has a null ``component_id`` and is kept.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_components(docs, rule).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each component and all rows without words.

    If several rows in a component share that id, ties are broken by content hash.
    """
    rows = materialize(_assign_components(docs, rule).filter(col("n_shingles") > 0))
    first_doc = F.min(struct(isnull("doc_id"), *DOC_KEY)).alias("first")
    clusters = (
        rows.groupBy("root")
        .agg(first_doc, count("*").alias("members"))
        .filter(col("members") > 1)
    )
    is_canonical = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_key") == col("first.text_key")
    )
    duplicate_keys = materialize(
        rows.join(prepare_lookup(clusters), "root")
        .groupBy(*DOC_KEY)
        .agg(bool_or(is_canonical).alias("wins"), count("*").alias("repeats"))
        .filter(~col("wins") | (col("repeats") > 1))
    )
    row = struct("doc.*")
    deduplicated = (
        join_documents(docs, prepare_lookup(duplicate_keys.filter("wins")), "inner")
        .groupBy("found.doc_id", "found.text_key")
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    )
    return join_documents(docs, prepare_lookup(duplicate_keys), "left_anti").union(
        deduplicated.select("row.*")
    )
