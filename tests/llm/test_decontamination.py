import pytest

from feedgauge.llm.decontamination import MatchConfig, drop_contaminated, find_overlaps
from feedgauge.operators import joins
from tests.llm import plain
from tests.llm.corpus import make_docs_df, replace_words, generate_text, collect_tuples

BENCHMARK_TEXT = generate_text("item", 20)
BENCHMARK_WORDS = BENCHMARK_TEXT.split()


def items(spark, *texts):
    return make_docs_df(spark, list(enumerate(texts)), "item_id long, text string")


def test_overlap_requires_ten_consecutive_words(spark):
    rows = [
        (1, "a b " + " ".join(BENCHMARK_WORDS[5:16]).upper() + " c"),
        (2, " ".join(BENCHMARK_WORDS[:9])),
        (3, "-".join(BENCHMARK_WORDS[10:])),
    ]
    overlaps = {
        row.doc_id: row
        for row in find_overlaps(
            make_docs_df(spark, rows), items(spark, BENCHMARK_TEXT)
        ).collect()
    }
    assert (overlaps[1].passages, overlaps[1].n_hit, overlaps[1].item_ids) == (
        [(2, 12), (3, 13)],
        11,
        [0],
    )
    assert (overlaps[2].passages, overlaps[2].n_hit, overlaps[2].item_ids) == (
        [],
        0,
        [],
    )
    assert overlaps[3].passages == [(0, 10)]


def test_lower_containment_matches_passages_with_a_changed_word(spark):
    docs = make_docs_df(
        spark,
        [
            (1, replace_words(BENCHMARK_TEXT, 10)),
            (2, replace_words(BENCHMARK_TEXT, 5, 12)),
            (3, replace_words(BENCHMARK_TEXT, 0, 19)),
        ],
    )
    config = MatchConfig(window_words=20, shingle_words=3, containment=15 / 18)
    assert collect_tuples(
        find_overlaps(docs, items(spark, BENCHMARK_TEXT), config), 3
    ) == collect_tuples([(1, 20, 20), (2, 20, 0), (3, 20, 20)])


def test_repetitive_and_short_items_match_reference_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    texts = [
        "a " * 12,
        "a b " * 7,
        "b",
        "a b a",
        "b a b a b a b",
        "a b a b c a b a b a b",
    ]
    docs = list(enumerate([*texts, "a " * 9, "c " + "b a " * 30, None]))
    expected = [row[:3] for row in plain.overlaps(docs, list(enumerate(texts)))]
    assert collect_tuples(
        find_overlaps(make_docs_df(spark, docs), items(spark, *texts)), 3
    ) == collect_tuples(expected)


def test_drop_contaminated_filters_rows_independently_and_preserves_schema(spark):
    docs = make_docs_df(
        spark,
        [
            (1, BENCHMARK_TEXT),
            (1, "clean"),
            (None, BENCHMARK_TEXT),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_docs = drop_contaminated(docs, items(spark, BENCHMARK_TEXT))
    assert clean_docs.schema == docs.schema
    assert collect_tuples(clean_docs, 2) == collect_tuples(
        [(1, "clean"), (None, None), (2, "twice"), (2, "twice")]
    )
    assert drop_contaminated(docs, items(spark)).count() == 6


def test_rejects_invalid_containment(spark):
    with pytest.raises(ValueError):
        find_overlaps(
            make_docs_df(spark, []),
            items(spark, BENCHMARK_TEXT),
            MatchConfig(containment=0),
        )
