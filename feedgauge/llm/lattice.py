"""A SentencePiece vocabulary with Viterbi (max-plus) search over the piece lattice.

A path segments a text into pieces. In a unigram model, a piece's weight is its log probability. In a BPE model,
all weights are 0, but two pieces may be adjacent only if the merge rules would leave them unchanged.
Exactly one path then has a finite weight, and it matches the model's encoding. Both use the same recurrence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from feedgauge.llm.batches import (
    code_points,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    utf8_bytes,
)
from feedgauge.llm.merges import MergeRules

SPACE_MARK = "▁"

_POINT_BITS = 21


class ViterbiPaths(NamedTuple):
    """The best path's weight, last piece and last piece length at every position in a batch of texts.

    Text i spans positions ``origins[i]`` to ``origins[i] + lengths[i]``; ``points`` holds the code point after each.
    """

    origins: np.ndarray
    lengths: np.ndarray
    points: np.ndarray
    weight: np.ndarray
    piece: np.ndarray
    span: np.ndarray


class Vocabulary:
    """The vocabulary of a serialized model. SentencePiece is used only to load the model and normalize text.

    User-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        self.size = model.vocab_size()
        self.unknown = model.unk_id()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_texts = dict(zip(normal_ids, model.id_to_piece(normal_ids)))
        self.longest = max(map(len, piece_texts.values()))
        scores = np.array(model.get_score(list(range(self.size))))
        scores[self.unknown] = scores[normal_ids].min() - 10
        self._merges = (
            MergeRules(piece_texts, scores, self.unknown)
            if self._is_merge_model()
            else None
        )
        self._weights = np.zeros(self.size) if self._merges else scores
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        self._has_bytes = model.is_byte(int(self._bytes[0]))
        self._adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._index_pieces(piece_texts)

    def _is_merge_model(self) -> bool:
        try:
            # Only unigram models support n-best encoding.
            return not self._model.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True

    def _index_pieces(self, piece_texts: dict[int, str]) -> None:
        """Build the piece trie, the table of byte pairs that occur within pieces, and each piece's decoded bytes."""
        transitions: dict[int, int] = {}
        terminals, surfaces = {}, [b""] * self.size
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece_id, text in piece_texts.items():
            node = 0
            for character in text:
                node = transitions.setdefault(
                    node << _POINT_BITS | ord(character), len(transitions) + 1
                )
            terminals[node], surfaces[piece_id] = (
                piece_id,
                text.replace(SPACE_MARK, " ").encode(),
            )
            encoded = list(text.encode())
            self._joined[encoded[:-1], encoded[1:]] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())
        for value, piece_id in enumerate(self._bytes):
            surfaces[piece_id] = bytes([value])
        surfaces[self.unknown] = self._model.decode([self.unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing spaces with its whitespace marker."""
        return pa.array(
            [self._model.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )

    def _edges(self, codepoints: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece occurrence. Unknown characters map to the unknown piece."""
        starts = np.flatnonzero(codepoints >= 0).astype(np.int32)
        nodes, edges = np.zeros(len(starts), np.int64), []
        for length in range(1, self.longest + 1):
            nodes = (
                self._steps.get_indexer(
                    nodes << _POINT_BITS | codepoints[starts + length - 1]
                )
                + 1
            )
            pieces = self._piece_at[nodes]
            if length == 1:
                pieces[pieces < 0] = self.unknown
            is_piece = pieces >= 0
            edges.append(
                (
                    starts[is_piece],
                    np.full(is_piece.sum(), length, np.int16),
                    pieces[is_piece],
                )
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
        return tuple(map(np.concatenate, zip(*edges)))

    def pieces_across(self, text: str, boundary: int) -> list[tuple[int, int, int]]:
        """Return the start, end and id of each piece in ``text`` that covers the character before ``boundary``."""
        starts, spans, pieces = self._edges(np.array([*map(ord, text), -1]))
        overlaps = (starts < boundary) & (starts + spans >= boundary)
        return list(
            zip(
                starts[overlaps].tolist(),
                (starts + spans)[overlaps].tolist(),
                pieces[overlaps].tolist(),
            )
        )

    def forward(
        self, texts: pa.Array, previous_pieces: np.ndarray | None = None
    ) -> ViterbiPaths:
        """Run a vectorized Viterbi forward pass, continuing each text from its entry in ``previous_pieces``."""
        characters, lengths = code_points(texts)
        origins = lengths_to_offsets(lengths + 1)[:-1]
        codepoints = np.insert(characters.astype(np.int32), np.cumsum(lengths), -1)
        weight = np.full(len(codepoints), -np.inf)
        span = np.zeros(len(codepoints), np.int16)
        piece = np.full(len(codepoints), self.unknown, np.int32)
        weight[origins], piece[origins] = 0, (
            self.unknown if previous_pieces is None else previous_pieces
        )

        starts, spans, pieces = self._edges(codepoints)
        depths = np.arange(len(codepoints)) - np.repeat(origins, lengths + 1)
        depths = depths.astype(np.min_scalar_type(lengths.max(initial=0)))[
            starts + spans
        ]
        order = np.argsort(depths, kind="stable")
        for edges in np.split(order, np.cumsum(np.bincount(depths))):
            edges = edges[weight[starts[edges]] > -np.inf]
            if self._merges and len(edges):
                edges = edges[self._merges.allow(piece[starts[edges]], pieces[edges])]
            ends = starts[edges] + spans[edges]
            totals = weight[starts[edges]] + self._weights[pieces[edges]]
            np.maximum.at(weight, ends, totals)
            # Edges are ordered shortest first, so ties resolve to the longest piece.
            is_best = totals == weight[ends]
            piece[ends[is_best]], span[ends[is_best]] = (
                pieces[edges[is_best]],
                spans[edges[is_best]],
            )
        return ViterbiPaths(origins, lengths, codepoints, weight, piece, span)

    def _backtrace(self, paths: ViterbiPaths) -> pa.ListArray:
        on_path = np.zeros(len(paths.points), bool)
        positions = paths.origins + paths.lengths
        while len(positions := positions[paths.span[positions] > 0]):
            on_path[positions] = True
            positions = positions - paths.span[positions]
        positions = np.flatnonzero(on_path)
        piece_ids = paths.piece[positions]
        widths = np.ones(len(positions), np.int64)
        is_unknown = piece_ids == self.unknown
        if self._has_bytes and is_unknown.any():
            codepoints = paths.points[positions[is_unknown] - 1]
            widths[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], codepoints, side="right"
            )
            piece_ids = np.repeat(piece_ids, widths)
            fallback_bytes = np.frombuffer(
                codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            piece_ids[piece_ids == self.unknown] = self._bytes[fallback_bytes]
        text_indices = lengths_to_parent_indices(paths.lengths + 1)[positions]
        return to_list_array(
            piece_ids,
            np.bincount(text_indices, widths, len(paths.lengths)).astype(np.int64),
        )

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalized texts at boundaries no piece can span. Also return each text's first segment index."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return segments, np.searchsorted(boundaries, offsets)

    def best_paths(self, texts: pa.Array) -> pa.ListArray:
        """Encode normalized texts as piece ids. No piece spans segments, so each distinct segment is encoded once."""
        segments, segment_offsets = self.segments(texts)
        distinct = segments.dictionary_encode()
        ids = self._backtrace(self.forward(distinct.dictionary)).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(segment_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Null and out-of-range ids decode as the unknown piece."""
        piece_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < self.size), piece_ids, self.unknown
        )
        data, offsets = utf8_bytes(self._surfaces.take(piece_ids))
        ends = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(ends, ends[1:])
        )
        prefix = " " * self._adds_space
        return [
            text.removeprefix(prefix) if valid else None
            for text, valid in zip(texts, ids.is_valid().to_pylist())
        ]
