"""Tests for SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from pitchframe.llm import drop_near_duplicates, queries, simhash_groups
from pitchframe.llm.hamming_trie import find_hamming_edges
from pitchframe.runtime import MIN_BYTES_PER_CORE, materialize
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    min_component_ids,
    prose,
    table,
)
from tests.work import measured


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ["01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_groups(corpus):
    ids = [doc_id for doc_id, _ in corpus]
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    return list(
        zip(
            ids, fingerprints, min_component_ids(ids, find_close_pairs(fingerprints, 4))
        )
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


def make_edge_case_corpus():
    base = prose(1, 2_000)
    near_duplicates = [f"{base} {prose(seed, seed)}" for seed in range(1, 25)]
    texts = [
        base,
        base.upper(),
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        *(prose(seed, 30) for seed in range(50, 70)),
    ]
    return [
        *enumerate(texts, 10),
        (5, prose(2, 80_000)),
        (10, base),
        (None, base),
        (None, "only"),
    ]


@pytest.mark.parametrize(
    ("distance", "max_pair_rows"), [(0, 4096), (4, 4096), (4, 40), (7, 150)]
)
def test_trie_join_components_match_brute_force(spark, distance, max_pair_rows):
    rng = random.Random(distance)
    base_hashes = [rng.getrandbits(64) for _ in range(400)]
    perturbed_hashes = [
        flip_random_bits(rng, bits, distance + i % 2)
        for i, bits in enumerate(base_hashes)
    ]
    dense_cluster = [
        flip_random_bits(rng, base_hashes[0], rng.randint(1, 6)) for _ in range(300)
    ]
    fingerprints = sorted(
        {0, 1, 2**63, 2**64 - 1, *base_hashes, *perturbed_hashes, *dense_cluster}
    )
    nodes_df = materialize(
        table(
            spark, [(to_signed_int64(bits),) for bits in fingerprints], node=pa.int64()
        )
    )
    index_by_node = {to_signed_int64(bits): i for i, bits in enumerate(fingerprints)}
    edges = rows(find_hamming_edges(nodes_df, distance, max_pair_rows))
    actual = min_component_ids(
        fingerprints, [(index_by_node[a], index_by_node[b]) for a, b in edges]
    )
    assert actual == min_component_ids(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_on_edge_cases(any_session):
    corpus = make_edge_case_corpus()
    expected = [
        (doc_id, to_signed_int64(bits), group)
        for doc_id, bits, group in reference_groups(corpus)
    ]
    assert len({bits for _, bits, group in expected if group == 10}) > 3
    assert_same_rows(
        rows(simhash_groups(make_documents(any_session, corpus))), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    corpus = make_edge_case_corpus()
    docs_df = make_documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    group_ids = {group for _, _, group in reference_groups(corpus)}
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"),
        [(id_, dict(corpus)[id_]) for id_ in group_ids],
    )


def test_deduplicates_large_materialized_table_without_shuffle(spark):
    session = spark.newSession()
    session.conf.set(MIN_BYTES_PER_CORE, "0")
    docs_df = make_documents(session, make_edge_case_corpus())
    deduplicated_df = drop_near_duplicates(materialize(docs_df))
    with measured(session) as metrics:
        actual = rows(deduplicated_df)
    assert metrics.bytes_shuffled == 0 and deduplicated_df.columns == docs_df.columns
    assert_same_rows(actual, rows(drop_near_duplicates(docs_df)))


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, small_tables):
    corpus = rows(
        queries.read_input_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{bits:016x}", group)
        for doc_id, bits, group in reference_groups(corpus)
    ]
    assert_same_rows(
        rows(queries.find_near_duplicate_documents(spark, small_tables)), expected
    )
