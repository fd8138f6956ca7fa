"""Tests for the streaming Viterbi tokenizer against the sentencepiece library."""

from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitchframe.llm import decode_pieces, encode_pieces, queries
from pitchframe.llm.segments import SegmentCache, resolve_tokenizer_path
from pitchframe.llm.sentence_pieces import SentencePieceModel
from pitchframe.llm.tasks import get_text_buffers
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, table

LONG_TEXTS = [
    prose(1, 50_000),
    prose(2, 8_000).replace(" ", ""),
    " " * 999,
    "=" * 999,
    "ab" * 999,
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceModel(Path(path).read_bytes())


def build_unigram_model() -> bytes:
    """Build a synthetic unigram model without byte fallback, serialized as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<fBB", score, 0x18, piece_type),
        )

    rng = random.Random(5)
    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("abc", repeat=size)
    ]
    vocab = [
        "▁",
        *words[:3],
        *rng.sample(words[3:], 60),
        *(f"▁{word}" for word in words[:9]),
    ]
    pieces = [encode_piece(text, -rng.uniform(2, 9), 1) for text in vocab]
    specs = encode_field(2, b"\x18\x01") + encode_field(3, encode_field(1, b"identity"))
    return b"".join(
        [encode_piece("<unk>", 0, 2), encode_piece("<s>", 0, 3), *pieces, specs]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" \nthering.=-▁é日"), min_size=1, max_size=4))
def test_ids_match_sentencepiece_for_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_most_likely_segmentation():
    model_proto = build_unigram_model()
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aaabbbccc xy", k=rng.randint(0, 60))) for _ in range(300)
    ]
    for text, ids in zip(
        texts, SentencePieceModel(model_proto).encode(pa.array(texts)).to_pylist()
    ):
        # Ignore order: permutations of the same pieces tie, and rounding may favor either one.
        assert sorted(ids) == sorted(reference.encode(text))
        assert reference.decode(ids) == reference.decode(reference.encode(text))


@pytest.mark.parametrize(
    "text", LONG_TEXTS[1:], ids=["unspaced", "spaces", "rule", "pairs"]
)
def test_streaming_encoder_emits_ids_with_bounded_lag(model, library, text):
    chars_read = chars_committed = max_lag = 0

    def stream_chars():
        nonlocal chars_read
        for chars_read, character in enumerate(text, 1):
            yield character

    for id_ in model.lattice.encode(stream_chars()):
        max_lag = max(max_lag, chars_read - chars_committed)
        chars_committed += len(library.id_to_piece(id_))
    assert chars_committed == len(text) and max_lag <= 4 * model.lattice.longest


def test_full_cache_does_not_affect_ids():
    def encode_as_bytes(segments: pa.Array) -> pa.Array:
        return pa.array([list(text.encode()) for text in segments.to_pylist()])

    cache = SegmentCache(encode_as_bytes, capacity=8)
    for seed in range(5):
        data, offsets = get_text_buffers(
            pa.array([prose(seed, 40), "", prose(seed + 1, 9)])
        )
        ids, id_offsets = cache.encode(data, offsets, data[1:] == ord(" "))
        assert ids.tolist() == data.tolist() and id_offsets.tolist() == offsets.tolist()


def test_encode_decode_round_trips_edge_cases(spark, path, library):
    corpus = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (None, "no id"), (4, "a")]
    encoded_df = encode_pieces(make_documents(spark, corpus), path, verify=True).cache()
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text in corpus]
    assert_same_rows(
        rows(encoded_df), [(*row, len(row[1]), True) for row in expected_ids]
    )
    decoded = rows(decode_pieces(encoded_df, path))
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in corpus])


def test_decode_handles_null_control_and_invalid_ids(spark, path, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 10**6],
        [*word_ids, lead_byte_id],
    ]
    encoded_df = table(
        spark, enumerate(id_lists), doc_id=pa.int64(), ids=pa.list_(pa.int64())
    )
    texts = [text for _, text in sorted(rows(decode_pieces(encoded_df, path)))]
    assert texts == ["", "", "word", "word ⁇  ⁇  ⁇ ", "word\ufffd"]


def test_handles_empty_input(spark, path):
    assert decode_pieces(encode_pieces(make_documents(spark, []), path), path).isEmpty()


def test_encoding_job_matches_sentencepiece_on_sample_data(
    spark, small_tables, library
):
    texts = rows(
        queries.read_input_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    encoded = rows(
        queries.encode_with_sentencepiece(spark, small_tables),
        "doc_id",
        "ids",
        "round_trip",
    )
    assert sorted(encoded) == sorted(
        (doc_id, library.encode(text), True) for doc_id, text in texts
    )
