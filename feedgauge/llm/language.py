"""Language identification with hyperdimensional profiles.

Every letter has a random bipolar (+1/-1) vector. A trigram's vector is the product of its letters' vectors, each
rotated by its position, and a text's profile is the sum of its trigram vectors. A language's prototype is
the sum of its texts' profiles. Each text is assigned the language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from feedgauge.llm.batches import (
    byte_lengths,
    code_points,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_parent_indices,
    mix64,
    iter_slices,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE, _LETTER_BITS = ord(" "), 21
_BATCH_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}
_TRIGRAM_BATCH_SIZE = 1024
# Weights are quantized to multiples of 1 / _RESOLUTION, so prototypes do not depend on summation order.
_RESOLUTION = 4096


@dataclass(frozen=True)
class Prototypes:
    """Languages in alphabetical order, with one unit-length row vector per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def _trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and a normalized, quantized weight row per text (all zeros if it has no letters).

    Non-letters are treated as spaces, and only trigrams centred on a letter are counted. Each weight is the
    square root of the trigram's relative frequency, which keeps a few common words from dominating.
    """
    space = pa.scalar(" ", texts.type)
    codepoints, lengths = code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    )
    alphabet = np.flatnonzero(np.bincount(codepoints))
    letter_lookup = np.zeros(alphabet[-1] + 1, np.int64)
    letter_lookup[alphabet] = [
        codepoint if chr(codepoint).isalpha() else _SPACE for codepoint in alphabet
    ]
    letters = letter_lookup[codepoints]
    is_valid = letters[1:-1] != _SPACE
    packed = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    codes, trigrams = pd.factorize(packed[is_valid])
    flat_indices = (
        lengths_to_parent_indices(lengths)[1:-1][is_valid] * len(trigrams) + codes
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * len(trigrams))
        .reshape(len(texts), -1)
        .astype(np.float32)
    )
    return trigrams, np.rint(
        _RESOLUTION * np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    )


def trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a row of sign bits per trigram. A 1 marks a negative component, so multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64)
    packed_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        alphabet, codes = np.unique(letters, return_inverse=True)
        packed_bits ^= np.roll(
            mix64(alphabet[:, None] * len(lanes) + lanes), position, axis=1
        )[codes]
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


def _bundle(trigrams: np.ndarray, weights: np.ndarray, dimensions: int) -> np.ndarray:
    negative_sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        negative_sums += weights[:, batch] @ trigram_bits(
            trigrams[batch], dimensions
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


def _language_sums(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows in iter_slices(byte_lengths(batch["text"]), **_BATCH_LIMITS):
            trigrams, weights = _trigram_weights(batch["text"][rows])
            labels = batch["lang"][rows].dictionary_encode()
            one_hot = np.eye(len(labels.dictionary), dtype=np.float32)[
                labels.indices.to_numpy()
            ].T
            partial_sums = _bundle(trigrams, one_hot @ weights, dimensions)
            for language, vector in zip(labels.dictionary.to_pylist(), partial_sums):
                sums[language] = sums.get(language, 0) + vector.astype(np.int64)
        if len(sums) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if sums:
        vectors = to_list_array(
            np.concatenate(list(sums.values())), np.full(len(sums), dimensions)
        )
        yield pa.record_batch({"lang": list(sums), "vector": vectors})


def fit_prototypes(labelled: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Fit prototypes on all rows with non-null ``text`` and ``lang``. Each task emits one vector per language.

    Languages whose texts contain no letters are skipped. Exceeding ``MAX_LANGUAGES`` raises an error.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    limit_arrow_batch_size(labelled.sparkSession)
    rows = (
        labelled.select("text", "lang")
        .dropna()
        .mapInArrow(
            partial(_language_sums, dimensions), "lang string, vector array<long>"
        )
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    rows = [row for row in rows if any(row.vector)]
    vectors = np.array([row.vector for row in rows], np.float64).reshape(
        len(rows), dimensions
    )
    return Prototypes(
        tuple(row.lang for row in rows),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def _predict_batch(prototypes: Prototypes, texts: pa.Array) -> dict[str, np.ndarray]:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if prototypes.languages:
        profiles = _bundle(*_trigram_weights(texts), prototypes.vectors.shape[1])
        norms = np.linalg.norm(profiles, axis=1)
        nonzero = norms > 0
        similarities = (
            profiles[nonzero] @ prototypes.vectors.T / norms[nonzero, None]
        ).round(9)
        languages[nonzero] = np.array(prototypes.languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[nonzero] = similarities.max(axis=1).clip(0, 1)
    return {"lang_pred": languages, "score": scores}


def predict_language(text: Column | str, prototypes: Prototypes) -> Column:
    """Return a struct of the predicted language ``lang_pred`` and its cosine similarity ``score``, from 0 to 1.

    Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has no
    letters, or if there are no prototypes.
    """
    return make_text_udf(
        partial(_predict_batch, prototypes),
        "lang_pred string, score double",
        **_BATCH_LIMITS,
    )(text)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return each document's ``lang_pred`` and ``score`` from :func:`predict_language`, without a shuffle."""
    return docs.select(
        "doc_id", predict_language("text", prototypes).alias("found")
    ).select("doc_id", "found.*")
