"""UDF wrappers and shared array helpers for running NumPy code over Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few slices, unless the session already sets a limit.

    Default 64 MB batches are copied several times in both the JVM and Python, and that memory is not released.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 8 * SLICE_BYTES)


def iter_slices(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield contiguous row slices within both limits. A row larger than ``max_bytes`` gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def make_text_udf(
    batch_fn: Callable[[pa.Array], Mapping[str, Any]], fields: str, **slice_limits: int
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn``, which maps texts to one array per field, in an Arrow UDF that returns a struct column.

    Nulls are replaced with empty strings, and ``batch_fn`` is called on one slice at a time to bound memory use.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_slices(byte_lengths(texts), **slice_limits):
            result = batch_fn(texts[row_slice])
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    udf = arrow_udf(apply, schema)
    return lambda text: udf(col(text).cast("string") if isinstance(text, str) else text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened ``values`` and list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    data, _ = utf8_bytes(texts)
    return (
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the text offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def extend_rolling_hashes(
    hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend the polynomial hashes of word sequences by one word each."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + next_word_hashes


class TokenizedBatch(NamedTuple):
    """Flattened, dictionary-encoded words: ``codes`` index into ``vocabulary`` and ``owners`` into the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.codes))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = byte_lengths(tokens) > 0
    text_indices = lengths_to_parent_indices(
        pc.list_value_length(token_lists).to_numpy()
    )[is_word]
    encoded = tokens.dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
