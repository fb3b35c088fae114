"""From raw documents to token ids for training: filter, strip boilerplate, deduplicate, decontaminate, encode.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage is written to Parquet and read
back by the next, so losing an executor only reruns its own tasks and intermediate results can be inspected.
All stages except the last preserve their input columns and accept empty tables and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedgauge.llm import decontamination, line_dedup, near_dedup, pieces, quality_rules
from feedgauge.llm.tables import BENCHMARK, DOCUMENTS
from feedgauge.session import build_session, resolve_output_dir

# With 48 bands, a pair exactly on the threshold shares no bucket with probability 5 in 10 million.
NEAR_DEDUP_CONFIG = near_dedup.SimilarityConfig(threshold=0.8, bands=48)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-heavy documents. Null and empty texts count as short."""
    return quality_rules.drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip lines shared by many sources, drop documents left blank and recompute ``n_chars``."""
    stripped = line_dedup.strip_boilerplate(docs)
    return stripped.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept.

    Near-duplicates share at least 80% of their five-word shingles.
    """
    return near_dedup.drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a whole benchmark item or any of its word 10-grams. Texts without words are kept."""
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check. Null text produces no ids."""
    return pieces.encode(docs, pieces.load_vocabulary(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to a new directory under ``output``. Return the final result."""
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
