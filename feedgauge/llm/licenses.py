"""License scanning as an exact set-containment join of text blocks and templates, using only Spark built-ins.

Tokens are word bigrams. Blocks overlap by half and are at least twice as long as the longest template, so
every notice fits entirely within a block regardless of line wrapping. Tokens are ordered by corpus
frequency. The prefix, length and positional filters then prune only pairs that cannot reach the threshold,
and the remaining candidates are verified against their full token sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from feedgauge.llm.license_templates import TEMPLATES, Template
from feedgauge.llm.tables import DOC_KEY, join_documents, prepare_lookup
from feedgauge.llm.words import (
    HEAD_POSITION,
    required_overlap,
    explode_word_positions,
    slice_words,
    tokenize,
)
from feedgauge.operators.joins import broadcast_if_within_limit
from feedgauge.session import materialize

_MIN_STRIDE = 64


def _bigram_token(start_col: str) -> Column:
    first, second = slice_words(start_col, 2)
    return concat(first, lit(" "), second).alias("token")


def _template_tokens(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Return one row per template token, with the token's ``position`` in the template."""
    rows = [
        struct(
            lit(template_id).alias("template"),
            lit(template.label).alias("label"),
            lit(template.family).cast("string").alias("family"),
            lit(template.verbatim).alias("verbatim"),
            lit(template.text).alias("text"),
        )
        for template_id, template in enumerate(templates)
    ]
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .withColumn("words", tokenize("text"))
    )
    exploded = tokenized.select("*", posexplode("words").alias("position", "word"))
    return exploded.select(
        "template", "label", "family", "verbatim", "position", _bigram_token("position")
    ).dropna(subset="token")


def _token_sets(tokens: DataFrame, frequencies: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's distinct ``tokens``, rarest first, and their positions as ``places``."""
    return (
        tokens.join(frequencies, "token", "left")
        .groupBy(*keys)
        .agg(
            sort_array(collect_set(struct("count", "token")))["token"].alias("tokens"),
            sort_array(collect_set(struct("position", "token"))).alias("places"),
        )
    )


def _match_blocks(blocks: DataFrame, templates: DataFrame, n_tokens: int) -> DataFrame:
    """Return block-template pairs that share at least ``needed`` tokens."""
    template_size = size("wanted")
    min_overlap = col("needed")
    prefixes = templates.select(
        "*",
        posexplode(F.slice("wanted", 1, template_size - min_overlap + 1)).alias(
            "rank", "token"
        ),
    )
    probes = blocks.select("*", posexplode("tokens").alias("block_rank", "token"))
    length_filter = size("tokens") >= min_overlap
    positional_filter = size("tokens") - col("block_rank") >= min_overlap
    # Keep each pair only at its rarest shared token, so it is verified once and needs no deduplication.
    is_rarest_shared = ~arrays_overlap(F.slice("wanted", 1, col("rank")), "tokens")
    overlap = size(array_intersect("tokens", "wanted"))
    return (
        probes.join(broadcast_if_within_limit(prefixes, n_tokens), "token")
        .filter(
            length_filter
            & positional_filter
            & is_rarest_shared
            & (overlap >= min_overlap)
        )
        .withColumn("containment", overlap / template_size)
    )


def _locate_matches(pairs: DataFrame) -> DataFrame:
    """Find the start of each verbatim occurrence, or of a fuzzy match aligned on its rarest shared token."""

    def is_verbatim_match(occurrence: Column) -> Column:
        def has_token_at_offset(expected: Column) -> Column:
            position = (occurrence["position"] + expected["position"]).alias("position")
            return array_contains(
                "places", struct(position, expected["token"].alias("token"))
            )

        return forall("wanted_places", has_token_at_offset)

    def get_first_position(positions_col: str) -> Column:
        return F.filter(
            positions_col, lambda occurrence: occurrence["token"] == col("token")
        )[0]["position"]

    aligned_start = greatest(
        get_first_position("places") - get_first_position("wanted_places"), lit(0)
    )
    starts = when(
        col("verbatim"), F.filter("places", is_verbatim_match)["position"]
    ).otherwise(array(aligned_start))
    max_containment = F.max("containment").over(
        Window.partitionBy(*DOC_KEY, "block", "family")
    )
    return (
        pairs.select(
            *DOC_KEY,
            "block",
            "family",
            "label",
            "verbatim",
            "containment",
            explode(starts).alias("start"),
        )
        .withColumn("best", max_containment)
        .filter(col("family").isNull() | (col("containment") == col("best")))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = 0.85,
) -> DataFrame:
    """Return each document's ``n_words`` and license ``matches``, sorted by zero-based ``start`` word position.

    Each match has the template's ``label`` and ``verbatim`` flag, and its ``containment``: the fraction of template
    tokens found in the block. The threshold is inclusive, and ties within a license family are all returned.
    Null texts, empty texts and single-word templates never match.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    template_tokens = materialize(_template_tokens(docs.sparkSession, templates))
    n_tokens, max_length = template_tokens.select(
        count("*"), F.max("position") + 1
    ).first()
    stride = max(_MIN_STRIDE, 2 * (max_length or 0))

    # Tokens absent from every template cannot contribute to an overlap, so filter them out during the scan.
    scanned = materialize(
        explode_word_positions(docs)
        .select(*DOC_KEY, "n_words", "position", _bigram_token("position"))
        .join(
            broadcast_if_within_limit(
                template_tokens.groupBy("token").count(), n_tokens
            ),
            "token",
            "left",
        )
        .filter((col("position") == HEAD_POSITION) | col("count").isNotNull())
        .drop("count")
    )
    tokens = scanned.filter(col("position") != HEAD_POSITION)
    frequencies = prepare_lookup(tokens.groupBy("token").count())

    block_id = floor(col("position") / stride)
    blocks = _token_sets(
        tokens.withColumn("block", explode(array(block_id, block_id + 1))),
        frequencies,
        *DOC_KEY,
        "block",
    )
    template_size = size("wanted")
    ordered_templates = (
        _token_sets(
            template_tokens, frequencies, "template", "label", "family", "verbatim"
        )
        .withColumnsRenamed({"tokens": "wanted", "places": "wanted_places"})
        .withColumn(
            "needed",
            when(col("verbatim"), template_size).otherwise(
                required_overlap(template_size, containment)
            ),
        )
    )
    match = struct(
        col("start").cast("long").alias("start"), "label", "verbatim", "containment"
    )
    matches = (
        _locate_matches(
            _match_blocks(blocks, ordered_templates, n_tokens * (max_length or 0))
        )
        # Deduplicate across overlapping blocks, one of which may contain only part of the notice.
        .groupBy(*DOC_KEY, "start", "label", "verbatim")
        .agg(F.max("containment").alias("containment"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    return join_documents(
        scanned.filter(col("position") == HEAD_POSITION),
        materialize(matches),
        "left",
        keyed=True,
    ).select("doc.doc_id", "n_words", coalesce("matches", array()).alias("matches"))
