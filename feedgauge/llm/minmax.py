"""Shingling, min-max hash signatures, and exact set intersections within a bounded-size cell."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    extend_rolling_hashes,
    mix64,
    split_words,
)

_SHINGLE_BATCH_SIZE = 1024
_MATRIX_ENTRIES = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` words yields a single shingle, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    remaining = words.remaining()
    shingles = np.zeros(len(remaining), np.uint64)
    for offset in range(width):
        shingles = extend_rolling_hashes(
            shingles, hashes[offset : offset + len(remaining)] * (remaining > offset)
        )
    shingles = mix64(shingles)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(lengths_to_offsets(words.counts), counts)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def compute_signatures(sets: Sequence[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute each set's min-max signature: the minimum under every permutation, followed by the maxima.

    Two sets agree on a given minimum or maximum with probability equal to their Jaccard similarity, so each
    permutation gives two unbiased samples. They are drawn without replacement, which slightly lowers the variance.
    """
    seeds = mix64(np.arange(n_permutations))[:, None]
    # An affine map with an odd multiplier permutes the 32-bit integers.
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    addends = (seeds >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(
        (len(sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    max_hashes = np.zeros_like(min_hashes)
    for shingles, min_row, max_row in zip(sets, min_hashes, max_hashes):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += addends
            np.minimum(min_row, permuted.min(axis=1), out=min_row)
            np.maximum(max_row, permuted.max(axis=1), out=max_row)
    return np.hstack([min_hashes, max_hashes])


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit LSH bucket key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(n_bands))
    for band_row in range(bands.shape[2]):
        keys = mix64(keys ^ bands[:, :, band_row])
    return keys.view(np.int64)


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, given their concatenated elements and ``sizes``."""
    codes, _ = pd.factorize(elements)
    shared = np.bincount(codes) > 1
    rows = lengths_to_parent_indices(sizes)[shared[codes]]
    columns = (np.cumsum(shared) - 1)[codes[shared[codes]]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_size = max(_MATRIX_ENTRIES // len(sizes), 1)
    for start in range(0, shared.sum(), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(sizes), min(batch_size, shared.sum() - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
