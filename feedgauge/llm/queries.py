"""Corpus jobs. Each applies one operator, with its production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from feedgauge.llm import (
    decontamination,
    extraction,
    language,
    licenses,
    line_dedup,
    near_dedup,
    pieces,
    pii,
    quality_model,
    quality_rules,
)
from feedgauge.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES

_COUNTED_KINDS = ("email", "ip", "card", "phone")
TOXIC, POOR, GOOD = 0, 1, 2


def _sorted_list(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items it matches.

    ``items_sha256`` is the hash of the matched item ids, sorted as strings and joined by commas.
    """
    overlaps = decontamination.find_overlaps(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_sorted_list(col("item_ids")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as ``kind:start:end`` spans.

    Email addresses, IP addresses, card numbers and international phone numbers are also counted, and
    ``base_sha256`` is the hash of their spans.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_pii(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 = toxic, 1 = poor, 2 = good) and whether it is likely good.

    The model is trained on ``labels``. Labels that do not determine a grade are ignored.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    non_toxic_grade = when(col("quality") == 0, POOR).when(col("quality") == 1, GOOD)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    model = quality_model.fit_quality_model(
        docs, labels.select("doc_id", grade.alias("grade"))
    )
    return quality_model.grade_documents(docs, model, min_grade=GOOD)


def piece_encoding(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    return pieces.encode(
        DOCUMENTS.read(spark, data_dir), pieces.load_vocabulary(spark, model_file)
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, keeping each only in the first document that contains it."""
    cleaned = line_dedup.find_boilerplate(DOCUMENTS.read(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, adverts, comments and other boilerplate."""
    pages = PAGES.read(spark, data_dir)
    extracted = extraction.extract_main_text(pages, extraction.train_labeller(pages))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_kept",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are ``held_out`` of training to measure accuracy.

    Documents with a null id are excluded from both the training and holdout sets.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predicted = language.identify_languages(
        docs, language.fit_prototypes(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, its failed rules, and whether it is kept.

    ``base_failed`` flags documents with fewer than 50 words or with over half of their words in repeated trigrams.
    """
    return quality_rules.evaluate_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of 85% or more."""
    return near_dedup.find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, with the highest template containment as ``score``.

    The ``base`` columns and the word positions cover only verbatim matches of a license name.
    """
    name_matches = F.filter("matches", lambda match: match["verbatim"])
    return licenses.find_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        _sorted_list(name_matches["label"]).alias("base_labels"),
        _sorted_list(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )
