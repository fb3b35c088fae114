"""Compare each corpus job with a brute-force reference on realistic, edge-case and empty tables."""

import os
import pickle
import subprocess
import sys
import zlib
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import duckdb
import pytest
from pyspark.serializers import CloudPickleSerializer
from sentencepiece import SentencePieceProcessor

from feedgauge.llm import queries, queries_sql
from tests.llm import plain
from tests.llm.corpus import TABLES, read_table_rows, collect_tuples

CORPORA = ["sample_dir", "odd_corpus", "empty_corpus"]
JOBS = [
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.quality_grades,
    queries.piece_encoding,
    queries.boilerplate_removal,
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.license_labels,
]


@pytest.fixture(scope="module", params=CORPORA)
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shipped():
    """Capture the pickled functions that the jobs send to executors."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, function):
        payloads.append(payload := original_dumps(serializer, function))
        return payload

    with mock.patch.object(CloudPickleSerializer, "dumps", capture_dumps):
        yield payloads


@pytest.fixture(scope="module")
def result(spark, data, shipped):
    """Yield a function returning a job's rows. Jobs run concurrently because small jobs leave most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(lambda job=job: job(spark, data).collect()) for job in JOBS
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def docs(data):
    return read_table_rows(data, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "job, brute_force, width",
    [
        (queries.personal_data, plain.personal_data, 6),
        (queries.quality_verdicts, plain.quality_measures, 7),
        (queries.near_duplicates, plain.near_duplicates, 4),
        (queries.license_labels, plain.license_names, 6),
    ],
)
def test_job_matches_brute_force(result, docs, job, brute_force, width):
    assert collect_tuples(result(job), width) == collect_tuples(brute_force(docs))


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.boilerplate_removal, queries_sql.BOILERPLATE_REMOVAL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["overlap", "boilerplate", "near duplicates"],
)
def test_job_matches_reference_sql(result, data, job, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            connection.read_parquet(table.location(data)).create_view(table.name)
        assert collect_tuples(result(job)) == collect_tuples(
            connection.sql(sql).fetchall()
        )


def test_benchmark_overlap_matches_brute_force(result, docs, data):
    items = read_table_rows(data, "benchmark", "item_id", "text")
    assert collect_tuples(result(queries.benchmark_overlap)) == collect_tuples(
        plain.overlaps(docs, items)
    )


def test_boilerplate_removal_matches_brute_force(result, data):
    expected = plain.remove_boilerplate(
        read_table_rows(data, "documents", "doc_id", "text", "source")
    )
    assert collect_tuples(result(queries.boilerplate_removal)) == collect_tuples(
        expected
    )


def test_token_ids_match_sentencepiece_and_round_trip(result, docs):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    expected = [
        (doc_id, tuple(ids := processor.encode(text or "")), len(ids), True)
        for doc_id, text in docs
    ]
    actual = [
        (row.doc_id, tuple(row.ids), row.n_tokens, row.round_trip)
        for row in result(queries.piece_encoding)
    ]
    assert collect_tuples(actual) == collect_tuples(expected)


def test_page_texts_extracts_article_text(result, data):
    pages = read_table_rows(data, "pages", "page_id", "url", "html")
    texts = [
        plain.extract_article_text(html) if "<article>" in (html or "") else ""
        for _, _, html in pages
    ]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(pages, texts)
    ]
    assert collect_tuples(result(queries.page_texts), 4) == collect_tuples(expected)


def test_assigns_language_unless_text_has_no_letters(result, docs):
    def make_expected_row(doc_id, text):
        is_held_out = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        return doc_id, is_held_out, not any(map(str.isalpha, text or ""))

    rows = result(queries.document_languages)
    assert collect_tuples(
        (*row[:2], row.lang_pred == "und") for row in rows
    ) == collect_tuples(make_expected_row(*doc) for doc in docs)
    assert all(0 <= row.score <= 1 for row in rows)


def test_assigns_grade_to_every_row(result, docs):
    rows = result(queries.quality_grades)
    assert collect_tuples(rows, 1) == collect_tuples(docs, 1)
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= queries.GOOD
        for row in rows
    )


def test_results_include_baseline_quality_failures_and_license_labels(result):
    assert not any(
        row.kept and row.base_failed for row in result(queries.quality_verdicts)
    )
    for row in result(queries.license_labels):
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) == bool(row.labels)


def test_task_functions_unpickle_without_package_installed(result, shipped, tmp_path):
    for job in JOBS:
        result(job)
    # A large function's payload is followed by a broadcast handle, which can only be unpickled inside a task.
    package_payloads = [payload for payload in shipped if b"feedgauge" in payload]
    code = "import pickle, sys; sys.modules['feedgauge'] = None; [*map(pickle.loads, pickle.load(sys.stdin.buffer))]"
    process = subprocess.run(
        [sys.executable, "-c", code],
        input=pickle.dumps(package_payloads),
        cwd=tmp_path,
        capture_output=True,
    )
    assert package_payloads and process.returncode == 0, process.stderr.decode()
