import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedgauge.llm import pieces
from feedgauge.llm.lattice import Vocabulary
from tests.llm.corpus import make_docs_df, generate_text

TEXTS = [
    generate_text(0, 300),
    generate_text(1, 100).replace(" ", ""),
    "a" * 333,
    " " * 150 + "=" * 150 + "-" * 77,
    "天气很好孩子们在花园里玩" * 20,
    "😀\x00\n é<s>ﬁ 🦜" * 30,
    *("international"[:n] * 3 for n in range(14)),
]


@pytest.fixture(scope="module")
def merge_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def vocabulary(merge_model):
    return Vocabulary(merge_model)


@pytest.fixture(scope="module")
def library(merge_model):
    return SentencePieceProcessor(model_proto=merge_model)


def build_unigram_model(scores):
    """Serialize a synthetic unigram model. Each piece has a text, a score and a type (2 means unknown)."""

    def serialize_piece(text, score, piece_type):
        fields = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return b"\x0a" + bytes([len(fields) + 2]) + fields + bytes([0x18, piece_type])

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def encode_texts(spark, texts, vocabulary, chunk_chars):
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    return sorted(pieces.encode(docs_df, vocabulary, chunk_chars).collect())


@pytest.mark.parametrize("chunk_chars", [16, 101])
def test_chunked_bpe_encoding_matches_sentencepiece(
    spark, vocabulary, library, chunk_chars
):
    rows = encode_texts(spark, TEXTS, vocabulary, chunk_chars)
    assert [row.ids for row in rows] == library.encode(TEXTS)
    assert all(row.round_trip for row in rows)


def test_chunked_unigram_encoding_finds_best_path(spark):
    rng = random.Random(0)
    piece_texts = [
        "▁",
        *(
            "".join(letters)
            for length in range(1, 6)
            for letters in product("ab", repeat=length)
        ),
    ]
    model = build_unigram_model(
        {text: -rng.uniform(1, 2 + len(text)) for text in piece_texts}
    )
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        "a" + "".join(rng.choices(["a", "b", " a"], [9, 9, n % 2], k=10 * n))
        for n in range(40)
    ]
    for row, reference_ids in zip(
        encode_texts(spark, texts, Vocabulary(model), 7), processor.encode(texts)
    ):
        assert row.round_trip
        assert sum(processor.get_score(row.ids)) == pytest.approx(
            sum(processor.get_score(reference_ids)), abs=1e-3
        )


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aeinst ▁\n.=")))
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(
    vocabulary, library, texts
):
    ids = vocabulary.best_paths(vocabulary.normalize(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert vocabulary.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_transfer_matrix_product_is_associative(vocabulary):
    text = "a" * 100
    a, b, c = (
        pieces.transfer_matrix(vocabulary, text[:16], text[:size], text[:16])
        for size in (17, 18, 19)
    )
    assert len(a) > 1
    assert pieces.max_plus_product(
        pieces.max_plus_product(a, b), c
    ) == pieces.max_plus_product(a, pieces.max_plus_product(b, c))


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi"), 2],
        [-1, None, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row[0] for row in ids_df.select(pieces.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [None, "", "Hi", "⁇  ⁇  ⁇ ", "�"]


def test_loads_vocabulary_from_uri(spark):
    model_uri = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").as_uri()
    assert pieces.load_vocabulary(spark, model_uri).size == 32_000
