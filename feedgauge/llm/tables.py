"""Corpus table definitions and helpers for joining results back to document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from feedgauge.operators.joins import broadcast_if_within_limit
from feedgauge.session import materialize
from feedgauge.sources.tables import INT, LONG, TEXT, Table, columns

DOCUMENTS = Table(
    "documents", columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
)
PAGES = Table("pages", columns(page_id=LONG, url=TEXT, html=TEXT))
BENCHMARK = Table("benchmark", columns(item_id=LONG, text=TEXT))
LABELS = Table("labels", columns(doc_id=LONG, quality=INT, toxic=INT))

# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
DOC_KEY = ("doc_id", "text_key")


def text_key(text: Column | str = "text") -> Column:
    """Return the text hash that distinguishes documents with the same id."""
    return xxhash64(text).alias("text_key")


def broadcast_if_small(
    materialized_df: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Broadcast a materialized DataFrame if it is small enough. A variable-width row counts as ``weight`` rows."""
    # Coalesce first: counting and forwarding materialized rows is so cheap that per-task overhead would dominate.
    coalesced = materialized_df.coalesce(
        2 * materialized_df.sparkSession.sparkContext.defaultParallelism
    )
    return broadcast_if_within_limit(
        coalesced,
        coalesced.select(F.sum(lit(1) if weight is None else weight)).first()[0] or 0,
    )


def prepare_lookup(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize ``df`` and measure its size before a join with a larger table.

    Small lookups are broadcast. Large ones are reshuffled, even if they were just grouped by the join key, since
    only then can adaptive query execution split a skewed partition.
    """
    return broadcast_if_small(materialize(df), weight)


def join_documents(
    docs: DataFrame, results: DataFrame, how: str, keyed: bool = False
) -> DataFrame:
    """Join ``docs`` (aliased ``doc``) to ``results`` (aliased ``found``) on the document key.

    ``docs`` must have a ``text`` column or, if ``keyed``, a precomputed ``text_key``.
    """
    text_hash = col("doc.text_key") if keyed else text_key("doc.text")
    join_condition = col("doc.doc_id").eqNullSafe(col("found.doc_id")) & (
        text_hash == col("found.text_key")
    )
    return docs.alias("doc").join(results.alias("found"), join_condition, how)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by smallest hash, so the result is independent of partitioning.

    Rows are prefiltered by a hash threshold. Otherwise every task, however many there are, would emit ``size`` rows.
    """
    unit_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    candidates = df.filter(unit_hash <= (2 * size + 100) / max(df.count(), 1))
    return candidates.distinct().orderBy(unit_hash, *df.columns).limit(size)
