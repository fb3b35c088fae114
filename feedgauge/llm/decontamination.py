"""Benchmark decontamination as a prefix-filtered set join, using only built-in functions.

Each benchmark window is a set of positional word shingles. A passage that contains at least the fraction
``containment`` of them must contain one of the window's rarest shingles (its prefix). Only prefix shingles are
joined with the corpus, so a common phrase inside a window does not make every document a candidate.

The corpus is scanned twice: to count the benchmark's shingles and to join the prefixes. Both scans apply a
fixed-size Bloom filter, so few corpus shingles reach the join even if the benchmark is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from feedgauge.llm.tables import (
    DOC_KEY,
    join_documents,
    prepare_lookup,
    broadcast_if_small,
)
from feedgauge.llm.words import (
    HEAD_POSITION,
    required_overlap,
    explode_word_positions,
    slice_words,
    tokenize,
)
from feedgauge.session import distinct_values, materialize

# Bytes of window text that count as one row toward the broadcast limit.
_ROW_BYTES = 128
# Bloom filter size in 64-bit words. The false positive rate is about 1% with ten million shingles.
_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows. A ``containment`` of 1 requires an exact word-for-word match."""

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct sliding windows of each item. An item shorter than the window size yields one window."""
    items = benchmark.select("item_id", tokenize("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = sequence(
        lit(1), greatest(F.size("words") - config.window_words + 1, lit(1))
    )
    windows = items.select("item_id", "words", explode(starts).alias("start")).select(
        "item_id", F.slice("words", col("start"), config.window_words).alias("words")
    )
    return windows.distinct().select(
        "*",
        unhex(md5(array_join("words", " "))).alias("window"),
        least(F.size("words"), lit(config.shingle_words)).alias("width"),
    )


def _shingle_hash(start_col: str, config: MatchConfig) -> Column:
    """Hash ``width`` consecutive words. Collisions only add candidates, which are verified against the actual words."""
    words = slice_words(start_col, config.shingle_words)
    return xxhash64(
        *(when(col("width") > offset, word) for offset, word in enumerate(words))
    )


def _corpus_shingles(
    docs: DataFrame, widths: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Return each corpus shingle with enough context words (``nearby``) to verify any window that contains it."""
    width = lit(widths[0]) if len(widths) == 1 else explode(lit(list(widths)))
    context_start = greatest(
        col("position") - max(config.window_words - config.shingle_words, 0), lit(0)
    )
    return (
        explode_word_positions(docs)
        .withColumn("width", width)
        .select(
            *DOC_KEY,
            "n_words",
            "position",
            ((col("position") == HEAD_POSITION) & (col("width") == widths[0])).alias(
                "is_head"
            ),
            when(
                col("position") != HEAD_POSITION, _shingle_hash("position", config)
            ).alias("shingle"),
            context_start.alias("nearby_from"),
            F.slice(
                "words",
                context_start + 1,
                col("position") - context_start + config.window_words,
            ).alias("nearby"),
        )
    )


def _prefilter_shingles(corpus: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Filter ``corpus`` with a Bloom filter of ``target_shingles``, always keeping the ``is_head`` sentinel rows."""
    slot = pmod("shingle", _FILTER_WORDS).alias("slot")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (32, 38, 44, 50)
        )
    )
    bloom_filter = target_shingles.groupBy(slot).agg(bit_or(mask).alias("bits"))
    joined = corpus.withColumn("slot", slot).join(
        broadcast(bloom_filter), "slot", "left"
    )
    return joined.filter(col("is_head") | (col("bits").bitwiseAND(mask) == mask)).drop(
        "slot", "bits"
    )


def _prefixes(windows: DataFrame, corpus: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the rarest shingles of each window, ranked by corpus frequency."""
    offsets = explode(sequence(lit(0), F.size("words") - col("width"))).alias("place")
    shingles = windows.select("*", offsets).select(
        "window", "place", _shingle_hash("place", config).alias("shingle")
    )
    frequencies = (
        _prefilter_shingles(corpus, shingles)
        .groupBy("shingle")
        .count()
        .join(shingles, "shingle", "left_semi")
    )
    ranked = (
        shingles.join(prepare_lookup(frequencies), "shingle", "left")
        .groupBy("window")
        .agg(
            sort_array(collect_list(struct("count", "shingle", "place"))).alias(
                "ranked"
            )
        )
        .withColumn("needed", required_overlap(F.size("ranked"), config.containment))
    )
    prefix = inline(F.slice("ranked", 1, F.size("ranked") - col("needed") + 1))
    return (
        ranked.join(windows, "window")
        .select("window", "words", "width", "needed", prefix)
        .drop("count")
    )


def _is_occurrence() -> Column:
    """Check whether the passage aligned with a joined prefix shingle meets its window's containment threshold."""
    size = F.size("words")
    start = col("start")
    width = col("width")
    in_bounds = (
        (col("n_words") >= size) & (start >= 0) & (start + size <= col("n_words"))
    )
    matching_positions = F.filter(
        sequence(lit(1), size - width + 1),
        lambda pos: F.slice("nearby", start - col("nearby_from") + pos, width)
        == F.slice("words", pos, width),
    )
    return when(in_bounds, F.size(matching_positions) >= col("needed")).otherwise(False)


def _find_occurrences(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per verified ``window`` occurrence, plus a sentinel row with a null window per input row."""
    widths = distinct_values(item_windows, "width") or [config.shingle_words]
    corpus = _corpus_shingles(docs, widths, config)
    prefixes = materialize(
        _prefixes(item_windows.drop("item_id").distinct(), corpus, config)
    )
    row_weight = ceil(octet_length(array_join("words", " ")) / _ROW_BYTES)
    return (
        _prefilter_shingles(corpus, prefixes)
        .join(broadcast_if_small(prefixes, row_weight), "shingle", "left")
        .withColumn("start", col("position") - col("place"))
        .filter(col("is_head") | col("window").isNotNull())
        # The explode stops the optimizer from merging this check into the filter above, so it runs only on candidates.
        .withColumn("verified", explode(array(_is_occurrence())))
        .filter(col("is_head") | col("verified"))
        .select(
            *DOC_KEY,
            "n_words",
            "window",
            "start",
            (col("start") + F.size("words")).alias("end"),
        )
    )


def _count_covered_words(passages_col: str) -> Column:
    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        newly_covered = max_end - greatest(acc["reach"], passage["start"])
        return struct(
            (acc["covered"] + newly_covered).alias("covered"), max_end.alias("reach")
        )

    return aggregate(
        passages_col,
        struct(lit(0).alias("covered"), lit(0).alias("reach")),
        merge_passage,
    )["covered"]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report each document's ``n_words``, matching ``passages``, matched word count ``n_hit`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Text is split with :func:`feedgauge.llm.words.tokenize`, and
    a passage is an end-exclusive range of word positions. Null and empty texts have no words and never match.
    Duplicate items are listed once. Items with a null id produce passages but are omitted from ``item_ids``.
    """
    item_windows = materialize(_item_windows(benchmark, config))
    occurrences = materialize(_find_occurrences(docs, item_windows, config))
    overlaps = (
        occurrences.join(
            prepare_lookup(item_windows.select("window", "item_id")), "window"
        )
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end"))).alias("passages"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_documents(
        occurrences.filter(col("window").isNull()),
        materialize(overlaps),
        "left",
        keyed=True,
    ).select(
        "doc.doc_id",
        "n_words",
        coalesce(_count_covered_words("passages"), lit(0)).cast("long").alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("passages", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_overlaps` finds a matching passage."""
    occurrences = _find_occurrences(
        docs, materialize(_item_windows(benchmark, config)), config
    )
    contaminated = (
        occurrences.filter(col("window").isNotNull()).select(*DOC_KEY).distinct()
    )
    return join_documents(docs, prepare_lookup(contaminated), "left_anti")
