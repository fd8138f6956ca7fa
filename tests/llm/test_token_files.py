"""Tests for Huffman coding, and for token files against the tokenizers library."""

from __future__ import annotations

import json
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchframe.llm import queries, read_token_files, write_token_files
from pitchframe.llm.bulk_tokenizer import BulkTokenizer
from pitchframe.llm.huffman import HuffmanCode, compute_limited_code_lengths
from pitchframe.llm.segments import resolve_tokenizer_path
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose

FRAGMENTS = [*" \n\t\r\u00a0\u2003\x1c'.1aZé日", "  ", "\n\n", "'s", "'ll", "the"]
FRAGMENTS.append("<|endoftext|>")
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return BulkTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_stream(tokenizer_path: str, corpus, end_id: int):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(corpus, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_limited_code_lengths(np.array(counts), max_bits).astype(int)
    nonzero_counts = [count for count in counts if count]
    candidates = product(range(1, max_bits + 1), repeat=len(nonzero_counts))
    min_cost = min(
        np.dot(nonzero_counts, c)
        for c in candidates
        if sum(2.0**-bits for bits in c) <= 1
    )
    assert np.dot(counts, lengths) == min_cost and lengths.max() <= max_bits
    assert [bool(bits) for bits in lengths] == [bool(count) for count in counts]
    assert sum(2.0**-bits for bits in lengths if bits) <= 1


def test_codes_are_canonical_and_oversized_vocabulary_is_rejected():
    payload, checkpoints = HuffmanCode([3, 1, 0, 3, 2]).encode(
        np.array([1, 4, 0, 3, 1]), 2
    )
    assert f"{int.from_bytes(payload):016b}" == "".join(
        ["0", "10", "110", "111", "0", "000000"]
    )
    assert checkpoints.tolist() == [0, 3, 9]
    with pytest.raises(ValueError):
        compute_limited_code_lengths(np.ones(9), 3)


@settings(deadline=None)
@given(st.lists(st.integers(0, 29), min_size=1, max_size=300), st.integers(1, 40))
def test_blocks_decode_independently(ids, block_size):
    code = HuffmanCode(compute_limited_code_lengths(3 ** np.arange(30), 14))
    payload, checkpoints = code.encode(np.array(ids), block_size)
    assert (
        code.decode(payload, checkpoints, block_size).ravel()[: len(ids)].tolist()
        == ids
    )
    block = len(checkpoints) // 2
    byte_offset = checkpoints[block] // 8
    expected = ids[block * block_size : (block + 1) * block_size]
    decoded = code.decode(
        payload[byte_offset:], checkpoints[[block]] - 8 * byte_offset, block_size
    )
    assert decoded[0, : len(expected)].tolist() == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_bulk_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    bulk_tokenizer, reference_tokenizer = tokenizers
    ids, offsets = bulk_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        *(prose(seed, seed) for seed in range(60)),
    ]
    corpus = [
        *zip(range(40, -400, -3), texts),
        (None, "no id"),
        *[(7_000, "again")] * 30,
    ]
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_documents(spark, corpus),
        str(output_dir),
        path,
        end_id=50_256,
        block_ids=16,
    )
    expected = list(reference_token_stream(path, corpus, 50_256))
    assert_same_rows(rows(read_token_files(spark, str(output_dir))), expected)

    part_files = sorted((output_dir / "segments").glob("*.parquet"))
    segments = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert len(part_files) > 1
    assert [id_ for row in segments for id_ in row["doc_ids"]] == [
        row[0] for row in expected
    ]
    assert sum(len(row["payload"]) for row in segments) < sum(
        row[2] for row in expected
    )
    assert max(json.loads((output_dir / "code.json").read_text())["code_lengths"]) <= 18


@pytest.mark.parametrize(
    "corpus", [[], [(1, None), (2, "")]], ids=["no rows", "one symbol"]
)
def test_corpora_without_text_round_trip(spark, tmp_path, path, corpus):
    write_token_files(make_documents(spark, corpus), f"{tmp_path}/tokens", path)
    actual = rows(read_token_files(spark, f"{tmp_path}/tokens"))
    assert_same_rows(actual, list(reference_token_stream(path, corpus, 0)))


def test_reading_incomplete_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_job_matches_reference_tokenizer_on_sample_data(spark, small_tables, path):
    corpus = rows(
        queries.read_input_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (*index_fields, zlib.crc32(np.array(ids, "<u4")))
        for *index_fields, ids in reference_token_stream(path, corpus, 0)
    ]
    assert_same_rows(
        rows(queries.export_and_index_token_files(spark, small_tables)), expected
    )
