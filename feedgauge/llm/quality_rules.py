"""Quality rules based on repetition coverage: the fraction of a text covered by duplicate n-grams and lines.

Metrics are computed per document within each partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, greatest, lit, size, when

from feedgauge.llm.batches import (
    TokenizedBatch,
    lengths_to_parent_indices,
    extend_rolling_hashes,
    mix64,
    split_words,
    make_text_udf,
    utf8_bytes,
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_REPEAT_LENGTH = 3
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Character ratios are relative to the number of characters in words.

    ``max_ngram_coverage`` maps an n-gram length to the maximum fraction of characters in n-grams that occur
    at least twice. First occurrences count too, so a fully duplicated text has coverage 1. Up to
    ``free_repeat_chars`` repeated characters are always allowed, such as a heading repeated as the last line.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.45, 7: 0.42, 10: 0.4}
    )
    max_line_coverage: float = 0.2
    free_repeat_chars: int = 200
    max_symbol_share: float = 0.05
    max_capital_share: float = 0.4


def _repeated_ngram_masks(
    words: TokenizedBatch, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with a mask of the words covered by n-grams of that length that repeat within their text."""
    word_hashes = words.hashes()
    remaining = words.remaining()
    starts = np.arange(len(word_hashes))
    ngram_hashes = mix64(np.arange(len(words.counts)))[words.owners]
    for length in range(1, max(lengths) + 1):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        ngram_hashes = extend_rolling_hashes(
            ngram_hashes[in_bounds], word_hashes[starts + length - 1]
        )
        if length in lengths:
            # A longer n-gram can repeat only if its prefix does, so stop extending the unique ones.
            repeated = pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()
            starts = starts[repeated]
            ngram_hashes = ngram_hashes[repeated]
            covered = np.zeros(len(word_hashes), bool)
            for offset in range(length):
                covered[starts + offset] = True
            yield length, covered


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and their non-whitespace characters."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = lengths_to_parent_indices(
        pc.list_value_length(line_lists).to_numpy()
    )
    is_duplicate = (
        pd.Series(
            text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
        )
        .duplicated()
        .to_numpy()
    )
    char_counts = pc.utf8_length(
        pc.replace_substring_regex(lines.filter(is_duplicate), r"[ \t-\r]+", "")
    ).to_numpy()
    return tuple(
        np.bincount(text_indices[is_duplicate], weights, len(texts)).astype(np.int64)
        for weights in (char_counts > 0, char_counts)
    )


def _count_ascii(texts: pa.Array, characters: bytes) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    byte_mask = np.isin(np.arange(256), list(characters))
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))


def _compute_metrics(lengths: Sequence[int], texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    metrics = {
        "n_words": words.counts,
        "word_chars": words.totals(word_lengths),
        "n_symbols": _count_ascii(texts, _SYMBOLS),
        "n_capitals": _count_ascii(texts, _CAPITALS),
    }
    metrics["n_dup_lines"], metrics["dup_line_chars"] = _count_duplicate_lines(texts)
    for length, covered in _repeated_ngram_masks(words, [_REPEAT_LENGTH, *lengths]):
        metrics[f"dup_{length}gram_chars"] = words.totals(word_lengths * covered)
        if length == _REPEAT_LENGTH:
            metrics["n_repeat_words"] = words.totals(covered)
    return metrics


def _metrics_column(thresholds: QualityThresholds) -> Column:
    lengths = sorted(thresholds.max_ngram_coverage)
    names = [*_COUNTS, *(f"dup_{length}gram_chars" for length in lengths)]
    return make_text_udf(
        partial(_compute_metrics, lengths), ", ".join(f"{name} long" for name in names)
    )("text")


def _failed_rules(metrics: Column, thresholds: QualityThresholds) -> Column:
    def exceeds(
        name: str, max_ratio: float, allowed_chars: int = thresholds.free_repeat_chars
    ) -> Column:
        return metrics[name] > greatest(
            max_ratio * metrics["word_chars"], lit(allowed_chars)
        )

    rules = {
        "too_short": metrics["n_words"] < thresholds.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"],
        **{
            f"repeated_{n}grams": exceeds(f"dup_{n}gram_chars", limit)
            for n, limit in thresholds.max_ngram_coverage.items()
        },
        "repeated_lines": exceeds("dup_line_chars", thresholds.max_line_coverage),
        "symbols": exceeds("n_symbols", thresholds.max_symbol_share, allowed_chars=0),
        "capitals": exceeds(
            "n_capitals", thresholds.max_capital_share, allowed_chars=0
        ),
    }
    return array_compact(array(*(when(failed, rule) for rule, failed in rules.items())))


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each document's metrics, its failed rules as ``broken_rules``, and ``kept``, true if none failed.

    Words are split on ASCII whitespace and compared exactly. ``n_repeat_words`` counts the words in trigrams
    that occur at least twice. A null or empty text has all-zero metrics and fails as too short. A metric
    equal to its threshold passes.
    """
    doc_metrics = docs.select("doc_id", _metrics_column(thresholds).alias("measures"))
    failed = _failed_rules(col("measures"), thresholds)
    return doc_metrics.select(
        "doc_id",
        "measures.*",
        failed.alias("broken_rules"),
        (size(failed) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule in :func:`evaluate_quality`."""
    return docs.where(size(_failed_rules(_metrics_column(thresholds), thresholds)) == 0)
