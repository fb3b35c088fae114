"""SentencePiece encoding and decoding, using a max-plus parallel scan for long documents.

A long text is split into fixed-size chunks, ignoring word boundaries. The state at a chunk boundary is the piece
containing the preceding character. Three steps find the best path without any task solving the whole text:

1. Compute each chunk's transfer matrix: the best weight from each start state to each end state.
2. Tree-reduce the matrices with max-plus products, then sweep back down to resolve the state at every boundary.
3. Backtrace each chunk between its two boundary states.

A single-chunk text has the empty state at both ends, so it needs only the last step and is not shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    length,
    lit,
    md5,
    octet_length,
    sort_array,
    struct,
    substr,
)

from feedgauge.llm.batches import (
    byte_lengths,
    limit_arrow_batch_size,
    iter_slices,
    make_text_udf,
)
from feedgauge.llm.lattice import Vocabulary
from feedgauge.session import materialize

CHUNK_CHARS = 1 << 16

# How many characters a piece extends before and after a chunk boundary. Both ends of a text have the empty state.
State = tuple[int, int]
Matrix = dict[tuple[State, State], float]
_EMPTY_STATE: State = (0, 0)

_CHUNK_SCHEMA = "chunk_no: int, before: string, body: string, after: string"


def load_vocabulary(spark: SparkSession, model_file: str | None = None) -> Vocabulary:
    """Load a model from any path that Spark can read. Defaults to the 32k model in ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    if "://" in path:
        return Vocabulary(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(path, "rb") as model:
        return Vocabulary(model.read())


def transfer_matrix(
    vocabulary: Vocabulary, before: str, body: str, after: str
) -> Matrix:
    """Compute a chunk's finite transfer weights, up to a constant. ``before`` and ``after`` are its context."""
    text = before + body + after
    start = len(before)
    end = len(before) + len(body)
    if before:
        entries = vocabulary.pieces_across(text[: start + vocabulary.longest], start)
    else:
        entries = [(0, 0, vocabulary.unknown)]

    # All paths agree between the first and last positions that no piece can span. That range adds the
    # same weight to every entry, so only the head before it and the tail after it are solved.
    segments, _ = vocabulary.segments(pa.array([body]))
    head_end = start + len(segments[0].as_py())
    tail_start = end - len(segments[-1].as_py())
    is_split = len(segments) > 1
    runs = [
        text[piece_end : head_end if is_split else None] for _, piece_end, _ in entries
    ] + [text[tail_start:]] * is_split
    piece_ids = [piece_id for _, _, piece_id in entries] + [
        vocabulary.unknown
    ] * is_split
    paths = vocabulary.forward(pa.array(runs), np.array(piece_ids))

    matrix = {}
    for run, (piece_start, piece_end, _) in enumerate(entries):
        head_weight = (
            paths.weight[paths.origins[run] + paths.lengths[run]] if is_split else 0.0
        )
        boundary = (
            paths.origins[-1] + end - tail_start
            if is_split
            else paths.origins[run] + end - piece_end
        )
        for ahead in range(len(after) + 1):
            back = int(paths.span[boundary + ahead]) - ahead
            weight = head_weight + paths.weight[boundary + ahead]
            if weight > -np.inf and (back > 0 or not after):
                matrix[
                    (start - piece_start, piece_end - start),
                    (back, ahead) if after else _EMPTY_STATE,
                ] = float(weight)
    return matrix


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Combine the transfer matrices of two adjacent spans. The product is associative."""
    successors: dict[State, list[tuple[State, float]]] = {}
    for (middle, end), weight in right.items():
        successors.setdefault(middle, []).append((end, weight))
    product: Matrix = {}
    for (start, middle), weight in left.items():
        for end, right_weight in successors.get(middle, ()):
            product[start, end] = max(
                product.get((start, end), -np.inf), weight + right_weight
            )
    return product


def boundary_states(matrices: Sequence[Matrix]) -> list[State]:
    """Return the best path's state at every chunk boundary, including both ends, in O(log n) recursion levels."""
    if len(matrices) == 1:
        return [_EMPTY_STATE, _EMPTY_STATE]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    coarse_states = boundary_states(
        [max_plus_product(*pair) for pair in pairs] + list(matrices[2 * len(pairs) :])
    )
    states = []
    for (left, right), start, end in zip(pairs, coarse_states, coarse_states[1:]):
        candidates = (
            (w + right.get((middle, end), -np.inf), middle)
            for (s, middle), w in left.items()
            if s == start
        )
        states += [start, max(candidates)[1]]
    return states + coarse_states[len(pairs) :]


def _split_into_chunks(
    vocabulary: Vocabulary, size: int, texts: pa.Array
) -> dict[str, list]:
    overlap = vocabulary.longest

    def iter_chunks(text: str) -> Iterator[tuple[int, str, str, str]]:
        for chunk_no, start in enumerate(range(0, max(len(text), 1), size)):
            end = start + size
            yield chunk_no, text[max(start - overlap, 0) : start], text[
                start:end
            ], text[end : end + overlap]

    return {
        "chunks": [
            list(iter_chunks(text)) for text in vocabulary.normalize(texts).to_pylist()
        ]
    }


def _chunk_matrix(vocabulary: Vocabulary) -> Column:
    arrow_type = pa.list_(
        pa.struct({"states": pa.list_(pa.int32()), "weight": pa.float64()})
    )

    @arrow_udf("array<struct<states: array<int>, weight: double>>")
    def compute_matrices(before: pa.Array, body: pa.Array, after: pa.Array) -> pa.Array:
        chunks = (
            [part.as_py() for part in chunk] for chunk in zip(before, body, after)
        )
        matrices = (
            transfer_matrix(vocabulary, *chunk) if chunk[1] else {} for chunk in chunks
        )
        return pa.array(
            [
                [([*s, *t], weight) for (s, t), weight in matrix.items()]
                for matrix in matrices
            ],
            arrow_type,
        )

    return compute_matrices("before", "body", "after")


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Align one text's chunks to pieces: each skips ``left`` characters and extends ``taken`` into the next chunk."""
    chunks = chunks.sort_by("chunk_no")
    matrices = [
        {
            (tuple(entry["states"][:2]), tuple(entry["states"][2:])): entry["weight"]
            for entry in entries
        }
        for entries in chunks["matrix"].to_pylist()
    ]
    offsets = pa.array([state[1] for state in boundary_states(matrices)], pa.int32())
    return (
        chunks.drop_columns("matrix")
        .append_column("left", offsets[:-1])
        .append_column("taken", offsets[1:])
    )


def _encode_long_texts(
    long_docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Return the ``ids`` of each distinct text, keyed by ``digest``. A group holds at most one text's chunks."""
    split_udf = make_text_udf(
        partial(_split_into_chunks, vocabulary, chunk_chars),
        f"chunks array<struct<{_CHUNK_SCHEMA}>>",
    )
    all_chunks = long_docs.select("digest", inline(split_udf("text")["chunks"]))
    chunks = materialize(all_chunks.dropDuplicates(["digest", "chunk_no"]))
    # Materialize so that a task does not run the scan and the backtrace in two Python workers at once.
    boundaries = materialize(
        chunks.select("digest", "chunk_no", _chunk_matrix(vocabulary).alias("matrix"))
        .groupBy("digest")
        .applyInArrow(
            _resolve_chunk_boundaries,
            "digest string, chunk_no int, left int, taken int",
        )
    )
    aligned_text = substr(
        concat("body", F.left("after", col("taken"))), col("left") + 1
    )
    backtrace_udf = make_text_udf(
        lambda texts: {"ids": vocabulary.best_paths(texts)}, "ids array<int>"
    )
    sorted_chunks = sort_array(collect_list(struct("chunk_no", "ids")))
    return (
        chunks.join(boundaries, ["digest", "chunk_no"])
        .select("digest", "chunk_no", backtrace_udf(aligned_text)["ids"].alias("ids"))
        .groupBy("digest")
        .agg(flatten(sorted_chunks["ids"]).alias("ids"))
    )


def _encode_unchunked(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode single-chunk texts, yielding one slice at a time because ids take more memory than their text."""
    for batch in batches:
        for rows in iter_slices(byte_lengths(batch["text"])):
            texts = batch["text"][rows]
            ids = vocabulary.best_paths(vocabulary.normalize(texts))
            round_trip = pc.equal(pa.array(vocabulary.decode(ids), texts.type), texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "ids": ids, "round_trip": round_trip}
            )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each document into piece ``ids``, with ``round_trip`` (whether they decode to it) and ``n_tokens``.

    No BOS or EOS tokens are added. The ids do not depend on ``chunk_chars``, except for ties between equal-weight
    paths in a unigram model. Null text is treated as empty and has no ids. Out-of-vocabulary characters use
    byte fallback or, if the model has no byte pieces, become one unknown piece each.
    """
    if chunk_chars < vocabulary.longest:
        raise ValueError(
            f"a chunk must hold the longest piece, of {vocabulary.longest} characters"
        )
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    # The byte length needs no scan of the text and short-circuits the check for most rows.
    is_short = (octet_length("text") <= chunk_chars) | (length("text") <= chunk_chars)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, round_trip boolean"
    encoded_short = rows.filter(is_short).mapInArrow(
        partial(_encode_unchunked, vocabulary), schema
    )

    long_docs = rows.filter(~is_short).withColumn("digest", md5("text"))
    round_trip = md5(decode("ids", vocabulary)) == col("digest")
    encodings = materialize(
        _encode_long_texts(long_docs, vocabulary, chunk_chars).withColumn(
            "round_trip", round_trip
        )
    )
    encoded_long = long_docs.join(encodings, "digest").select(*encoded_short.columns)
    return encoded_short.unionByName(encoded_long).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of ``ids`` to text, preserving nulls. Invalid byte sequences become U+FFFD.

    This inverts :func:`encode` up to the model's normalization, which treats a literal U+2581 as a space.
    """

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        parts = (
            pa.array(vocabulary.decode(id_lists[rows]), pa.string())
            for rows in iter_slices(sizes)
        )
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return decoded(ids)
