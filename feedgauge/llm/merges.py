"""Adjacency constraints between the pieces of a byte-pair encoding (BPE) model.

A piece sequence is a valid encoding if and only if every adjacent pair, encoded in isolation, yields the same two
pieces. This makes encoding a local constraint, which a path search can handle chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.batches import lengths_to_offsets, lengths_to_parent_indices

# Size of the direct-mapped cache (a prime). Each slot holds the most recent pair that hashed to it.
_CACHE_SLOTS = 1_048_573


class MergeRules:
    """Merge rules derived from piece ``texts``: two symbols merge if they concatenate to a piece, highest score first.

    The ``unk_id`` piece is treated as empty, so any piece that is valid on its own may follow it.
    """

    def __init__(self, texts: Mapping[int, str], scores: np.ndarray, unk_id: int):
        self._size = len(scores)
        self._unknown = unk_id
        self._memo = None
        ids = {text: piece_id for piece_id, text in texts.items()}
        rules = {
            ids[text[:split]] * self._size + ids[text[split:]]: piece_id
            for piece_id, text in texts.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        # The last entry is a sentinel for pairs with no merge rule.
        self._pairs = pd.Index(list(rules))
        self._results = np.array([*rules.values(), unk_id])
        self._scores = np.append(scores[self._results[:-1]], -np.inf)
        char_ids = (
            [ids.get(char, unk_id) for char in texts.get(piece_id, "")]
            for piece_id in range(self._size)
        )
        self._spellings = pa.array(char_ids, pa.list_(pa.int32()))

    def allow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right_ids`` may follow the corresponding piece in ``left_ids``."""
        if self._memo is None:
            self._memo = np.full(_CACHE_SLOTS, -1)
        pair_keys = left_ids.astype(np.int64) * self._size + right_ids
        entries = self._memo[pair_keys % _CACHE_SLOTS]
        if (is_miss := entries >> 1 != pair_keys).any():
            codes, misses = pd.factorize(pair_keys[is_miss])
            self._memo[misses % _CACHE_SLOTS] = computed = misses << 1 | self._survive(
                *np.divmod(misses, self._size)
            )
            entries[is_miss] = computed[codes]
        return (entries & 1).astype(bool)

    def _survive(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair re-encodes to itself. Each iteration applies one merge to every active pair."""
        char_ids = self._spellings.take(np.column_stack([left_ids, right_ids]).ravel())
        symbols = char_ids.flatten().to_numpy().astype(np.int64)
        lengths = pc.list_value_length(char_ids).to_numpy().reshape(-1, 2)
        # Merging preserves the characters, so it is enough to compare the symbol count and the first symbol.
        counts = (lengths > 0).sum(axis=1)
        first_ids = np.where(left_ids == self._unknown, right_ids, left_ids)
        is_valid = counts == 0
        active = np.flatnonzero(counts)
        lengths = lengths.sum(axis=1)[active]
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            pair_indices = lengths_to_parent_indices(lengths)
            rule_indices = self._pairs.get_indexer(
                symbols * self._size + np.roll(symbols, -1)
            )
            rule_indices[starts + lengths - 1] = -1
            scores = self._scores[rule_indices]
            best_scores = np.maximum.reduceat(scores, starts)
            finished = best_scores == -np.inf
            is_valid[active] = (
                finished
                & (lengths == counts[active])
                & (symbols[starts] == first_ids[active])
            )

            best_positions = np.flatnonzero(scores == best_scores[pair_indices])
            leftmost = best_positions[
                np.searchsorted(best_positions, starts[~finished])
            ]
            symbols[leftmost] = self._results[rule_indices[leftmost]]
            keep_mask = ~finished[pair_indices]
            keep_mask[leftmost + 1] = False
            symbols = symbols[keep_mask]
            active = active[~finished]
            lengths = lengths[~finished] - 1
        return is_valid
