import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedgauge.llm import minmax
from feedgauge.llm.cells import CellLinker
from feedgauge.llm.components import connected_components
from feedgauge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from feedgauge.operators import joins
from tests.llm import plain
from tests.llm.corpus import make_docs_df, replace_words, generate_text, collect_tuples


def make_near_duplicate_texts():
    """Build a large cluster, a similarity chain, pairs at and below the threshold, and texts sharing a passage."""
    rng = random.Random(0)
    original = generate_text("original", 150)
    chain_words = generate_text("chain", 400).split()
    cluster = [
        replace_words(original, *rng.sample(range(150), 1 + n % 4), mark=f"m{n}x")
        for n in range(120)
    ]
    variants = [
        replace_words(text, rng.randrange(150), mark="cousin") for text in cluster[::3]
    ]
    chain = [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    at_threshold, below_threshold = (
        generate_text(seed, 104).split() for seed in ("on", "below")
    )
    pairs = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
        )
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 100)} {generate_text(n, 5 + n)}" for n in range(30)
    ]
    texts = [
        original,
        *cluster,
        *variants,
        *chain,
        *pairs,
        *shared_passage_texts,
        *[cluster[0]] * 50,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_docs, broadcast_rows", [(512, 200_000), (8, -1)])
def test_components_match_brute_force_regardless_of_cell_size(
    spark, monkeypatch, block_docs, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = make_near_duplicate_texts()
    actual_df = find_near_duplicates(
        make_docs_df(spark, docs), SimilarityConfig(block_docs=block_docs)
    )
    assert collect_tuples(actual_df) == collect_tuples(plain.near_duplicates(docs))


def test_similar_pairs_with_different_labels_share_a_cell(spark):
    rng = random.Random(0)

    def make_shingle_set():
        start = rng.choice((0, 0, 4, 9))
        end = rng.choice((100, 100, 97, 88))
        removed = rng.sample(range(30), rng.randrange(14))
        return (
            set(range(start, end))
            .difference(removed)
            .union(rng.sample(range(200, 230), rng.randrange(14)))
        )

    sets = [make_shingle_set() for _ in range(150)]
    labels = [0 if node % 2 else node for node in range(len(sets))]
    rows = [
        (7, node, len(shingles), labels[node], min(map(len, sets)), list(shingles))
        for node, shingles in enumerate(sets)
    ]
    schema = "bucket long, node long, n_shingles long, label long, smallest long, shingles array<long>"
    members_df = spark.createDataFrame(rows, schema)
    cells_by_node = defaultdict(set)
    assignments_df = CellLinker(Fraction(85, 100), 8, 10**6).seats(
        members_df.drop("shingles"), members_df["node", "shingles"]
    )
    for assignment in assignments_df.collect():
        cells_by_node[assignment.node].add(assignment.cell)
    pairs = (
        pair
        for pair in combinations(range(len(sets)), 2)
        if labels[pair[0]] != labels[pair[1]]
    )
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        cells_by_node[a] & cells_by_node[b] for a, b in similar_pairs
    )
    assert (
        max(
            Counter(
                cell for node_cells in cells_by_node.values() for cell in node_cells
            ).values()
        )
        <= 40
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    a, b, c, d = (generate_text(seed, 200) for seed in "abcd")
    rows = [
        (2, a),
        (2, a),
        (5, replace_words(a, 9)),
        (None, a),
        (5, b),
        (7, c),
        (7, c.upper()),
        (None, d),
        (8, ""),
        (9, None),
    ]
    docs_df = make_docs_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = collect_tuples(
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    )
    assert actual == collect_tuples(
        [(2, a), (5, b), (7, c), (None, d), (8, ""), (9, None)]
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (300, 100)).astype(np.uint64)
    left, right = (
        minmax.compute_signatures(list(sets), 96)
        for sets in (unions[:, :80], unions[:, 20:])
    )
    hash_matches = left == right
    assert [hash_matches[:, :96].mean(), hash_matches[:, 96:].mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert hash_matches.mean(axis=1).var() < 1.2 * 0.6 * 0.4 / 192
    assert (
        minmax.band_keys(left, 32) == minmax.band_keys(right, 32)
    ).mean() == pytest.approx(0.6**6, abs=0.008)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = range(100, 160)
    cycle = [200, 202, 201]
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
        (300, 300),
    ]
    actual_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert collect_tuples(actual_df) == collect_tuples(expected)
