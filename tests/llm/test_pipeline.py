import pytest

import corpus_pipeline
from feedgauge.llm.tables import DOCUMENTS
from tests.llm import plain
from tests.llm.corpus import (
    make_docs_df,
    replace_words,
    make_edge_case_tables,
    generate_text,
    read_table_rows,
    collect_tuples,
    write_tables,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    article = generate_text("article", 200)
    benchmark_item = generate_text("item", 15)
    texts = {n: f"Accept all cookies\n{generate_text(n, 80)}" for n in range(10)}
    texts |= {
        10: "too short",
        11: "spam " * 80,
        12: None,
        13: article,
        14: replace_words(article, 99),
        15: article,
    }
    texts |= {
        16: f"{generate_text('leak', 60)} {benchmark_item}",
        17: generate_text("giant", 20_000),
    }
    documents = [
        (n, text, "en", f"site{n}", len(text or "")) for n, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[(1, benchmark_item)]
    )

    encoded_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name in STAGE_NAMES[:-1]
    ]
    assert all(stage_df.schema == DOCUMENTS.schema for stage_df in stage_dfs)
    stage_rows = [
        {row.doc_id: row for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip([texts, *stage_rows], stage_rows)
    ]
    assert dropped_ids == [{10, 11, 12}, set(), {14, 15}, {16}]
    assert [
        doc_id for doc_id, row in stage_rows[-1].items() if "cookies" in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_rows[-1].values())
    assert {row.doc_id: row.round_trip for row in encoded_rows} == dict.fromkeys(
        stage_rows[-1], True
    )


def test_removes_near_duplicates_at_80_percent_similarity(spark, empty_corpus):
    # 104 words yield 100 shingles; the first 84 words yield 80 of them and the first 83 yield 79.
    texts = [
        generate_text("on", 104),
        generate_text("on", 84),
        generate_text("below", 104),
        generate_text("below", 83),
    ]
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, make_docs_df(spark, list(enumerate(texts))), empty_corpus
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


def test_deduplication_matches_brute_force(spark, sample_dir):
    cluster_rows = plain.near_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), percent=80
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, DOCUMENTS.read(spark, sample_dir), sample_dir
    )
    assert collect_tuples(deduplicated_df, 1) == collect_tuples(
        (doc_id,) for doc_id, *_, is_first in cluster_rows if is_first
    )


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("name, without_words", list(zip(STAGE_NAMES, [0, 0, 3, 3, 3])))
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, odd_corpus, name, without_words
):
    docs_df = make_docs_df(
        spark, make_edge_case_tables()["documents"], DOCUMENTS.schema
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes or name == STAGE_NAMES[-1]
    id_counts = collect_tuples(result_df, 1)
    assert (
        id_counts[0,] + id_counts[1,] + id_counts[2,] == without_words
        and id_counts[25,] == 1
    )
