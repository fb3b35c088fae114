"""Main-text extraction with a bidirectional LSTM that labels a page's sequence of leaf blocks.

Block features include the hashed tag path, its distance from neighbouring blocks' paths, hashed words, length and
link density. The labeller is trained on a bounded sample of pages. Inference runs within each partition, so it
needs no shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from feedgauge.llm import lstm
from feedgauge.llm.batches import lengths_to_offsets, split_words, make_text_udf
from feedgauge.llm.html_blocks import Block, Path, parse_text_blocks
from feedgauge.llm.page_lessons import (
    LayoutGenerator,
    LabelledPage,
    generate_filler_paragraphs,
    label_from_markup,
)
from feedgauge.llm.tables import bounded_sample

_ZONES = ("plain", "content", "lead", "furniture")
_PATH_SLOTS, _WORD_SLOTS, _ROUTE_STEPS = 96, 64, 4
_BLOCK_BATCH_SIZE = 8192


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: sample up to ``max_pages`` pages within ``max_page_chars`` and add ``layouts`` synthetic ones.

    Training uses every block of a page by default, so the longest page determines the cost of an update. If
    ``max_page_blocks`` is set, longer pages are truncated to that many blocks, taken from the start and end.
    """

    max_pages: int = 200
    max_page_chars: int = 200_000
    layouts: int = 3000
    hidden: int = 16
    updates: int = 400
    seed: int = 0
    max_page_blocks: int | None = None


def _path_vector(steps: tuple[tuple[str, ...], ...], zone: str) -> np.ndarray:
    vector = np.zeros(len(_ZONES) + _PATH_SLOTS, np.float32)
    vector[_ZONES.index(zone)] = 3
    innermost = [f"<{step[0]}>" for step in steps[-1:]]
    for name in chain(innermost, *steps):
        vector[len(_ZONES) + zlib.crc32(name.encode()) % _PATH_SLOTS] = 0.5
    return vector


def _nesting_features(page: Sequence[Block]) -> np.ndarray:
    """Encode each block's DOM distance to its neighbours and the share of page text in it and its siblings."""
    routes = [before.path.route_to(after.path) for before, after in pairwise(page)]
    route_flags = np.zeros((len(page) + 1, 2 * _ROUTE_STEPS))
    route_flags[1:-1] = (
        np.reshape(routes, (-1, 2, 1)) >= np.arange(_ROUTE_STEPS)
    ).reshape(-1, 2 * _ROUTE_STEPS)
    chars_by_parent: Counter[Path | None] = Counter()
    for block in page:
        chars_by_parent[block.path.parent] += (
            len(block.text) * (1 - block.linked) * (block.path.zone != "furniture")
        )
    shares = np.array([chars_by_parent[block.path.parent] for block in page]) / max(
        chars_by_parent.total(), 1
    )
    return np.column_stack([route_flags[:-1], route_flags[1:], 2 * shares])


def iter_block_features(pages: Sequence[Sequence[Block]]) -> Iterator[np.ndarray]:
    """Yield feature matrices in bounded batches, with one row per block across all pages."""
    blocks = list(chain(*pages))
    nesting = np.concatenate([_nesting_features(page) for page in pages])
    for start in range(0, len(blocks), _BLOCK_BATCH_SIZE):
        batch = slice(start, start + _BLOCK_BATCH_SIZE)
        yield np.hstack([_local_features(blocks[batch]), nesting[batch]]).astype(
            np.float32
        )


def _local_features(blocks: Sequence[Block]) -> np.ndarray:
    path_keys = [(block.path.steps, block.path.zone) for block in blocks]
    path_vectors = {key: _path_vector(*key) for key in set(path_keys)}
    words = split_words(
        pc.utf8_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    flat_indices = words.owners * _WORD_SLOTS + (
        words.hashes() % np.uint64(_WORD_SLOTS)
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_SLOTS).reshape(
        len(blocks), _WORD_SLOTS
    )
    columns = (
        [path_vectors[key] for key in path_keys],
        counts / (words.counts[:, None] + 4),
        np.tanh(np.log1p(words.counts) / 3),
        [(2 * block.linked, block.text[-1] in ".!?", 1) for block in blocks],
    )
    return np.column_stack(columns)


def train_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> lstm.Weights:
    """Train on the ``html`` of sampled ``pages``, using only synthetic layouts if none has article markup."""
    eligible = pages.select(
        when(length("html") <= config.max_page_chars, col("html")).alias("html")
    )
    sample = bounded_sample(eligible, config.max_pages).dropna().collect()
    return train_from_html(sorted(row.html for row in sample), config)


def _truncate_middle(page: LabelledPage, max_blocks: int | None) -> LabelledPage:
    if max_blocks is None or len(page) <= max_blocks:
        return page
    return page[: max_blocks - max_blocks // 2] + page[len(page) - max_blocks // 2 :]


def train_from_html(htmls: Sequence[str], config: TrainingConfig) -> lstm.Weights:
    """Train on the given pages and on random synthetic layouts of their text."""
    rng = Random(config.seed)
    labelled = [label_from_markup(parse_text_blocks(html)) for html in htmls]
    generator = LayoutGenerator(
        [block.text for page in labelled for block, is_content in page if is_content]
        or generate_filler_paragraphs(rng),
        rng,
    )
    training_pages = [
        _truncate_middle(page, config.max_page_blocks) for page in labelled if page
    ]
    training_pages += [generator.page() for _ in range(config.layouts)]

    blocks, labels = zip(*(zip(*page) for page in training_pages))
    features = np.split(
        np.vstack(list(iter_block_features(blocks))),
        lengths_to_offsets(list(map(len, blocks)))[1:-1],
    )
    examples = [
        (rows, np.array(targets, np.float32)) for rows, targets in zip(features, labels)
    ]
    return lstm.train(examples, config.hidden, config.updates, config.seed)


def _extract(weights: lstm.Weights, htmls: pa.Array) -> dict[str, object]:
    pages = [parse_text_blocks(html) for html in htmls.to_pylist()]
    lengths = np.array(list(map(len, pages)))
    inputs = [lstm.project(weights, rows) for rows in iter_block_features(pages)]
    predictions = iter(
        lstm.compute_logits(weights, np.concatenate(inputs), lengths) > 0
        if inputs
        else ()
    )
    content = [[block.text for block in page if next(predictions)] for page in pages]
    return {
        "text": [" ".join(texts) for texts in content],
        "n_blocks": lengths,
        "n_kept": [len(texts) for texts in content],
    }


def main_text(html: Column | str, labeller: lstm.Weights) -> Column:
    """Return a struct of the article ``text``, total block count ``n_blocks`` and retained block count ``n_kept``.

    Blocks are joined with a single space in page order. Null, empty and boilerplate-only pages yield an empty
    string. Blocks exactly on the decision boundary are excluded.
    """
    return make_text_udf(
        partial(_extract, labeller), "text string, n_blocks long, n_kept long"
    )(html)


def extract_main_text(pages: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Return each row's ``page_id`` and ``url``, which may be null or duplicated, with its :func:`main_text` fields."""
    extracted = pages.select(
        "page_id", "url", main_text("html", labeller).alias("found")
    )
    return extracted.select("page_id", "url", "found.*")
