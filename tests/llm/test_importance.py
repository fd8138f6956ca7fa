"""Test importance resampling and its distributed sort against pure-Python references."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from pitchframe.llm import importance_ranks, queries, resample_towards
from pitchframe.llm.importance import HashedFeatures
from pitchframe.llm.regular_sampling import rank_rows
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_words,
    prose,
    table,
)

TARGET = [*(prose(seed, 80) for seed in range(30)), None, ""]


def reference_ranks(corpus, target, order=1, buckets=10_000, percent=10):
    def hash_ngrams(text):
        words = reference_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    corpus_features = [hash_ngrams(text) for _, text in corpus]
    corpus_counts = Counter(
        bucket for features in corpus_features for bucket in features
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    totals = corpus_counts.total() + buckets, target_counts.total() + buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log((target_counts[bucket] + 1) * totals[0] / (n + 1) / totals[1])
        )
        for bucket, n in corpus_counts.items()
    }
    scored = []
    for (doc_id, _), features in zip(corpus, corpus_features):
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(map(log_ratios.get, features))
        scored.append([doc_id, len(features), weight, weight + gumbel_noise, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, corpus)
        if len(reference_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize("order, buckets, percent", [(1, 10_000, 100), (3, 70_001, 35)])
def test_ranks_match_reference_on_edge_cases(any_session, order, buckets, percent):
    texts = [
        prose(100 + size, size, lang) for size in range(15, 40) for lang in ("en", "de")
    ]
    corpus = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, prose(9, 200_000), "x" * 2_000_000], -5)
    ]
    corpus += [*[corpus[20]] * 30, (None, texts[30]), (None, texts[30]), (None, None)]
    actual = importance_ranks(
        make_documents(any_session, corpus),
        make_documents(any_session, enumerate(TARGET)).drop("doc_id"),
        percent=percent,
        features=HashedFeatures(order, buckets),
    )
    assert_same_rows(
        rows(actual), reference_ranks(corpus, TARGET, order, buckets, percent)
    )


def test_resampling_selects_documents_similar_to_target(spark):
    corpus = [
        (seed, prose(500 + seed, 60, "en" if seed < 10 else "fr")) for seed in range(40)
    ]
    docs = make_documents(spark, corpus)
    sampled = resample_towards(
        docs, make_documents(spark, enumerate(TARGET)), percent=25
    )
    assert sampled.columns == docs.columns
    assert sorted(rows(sampled, "doc_id", "text")) == corpus[:10]


def test_empty_tables(spark):
    corpus = list(enumerate(TARGET))
    empty_df = make_documents(spark, [])
    assert importance_ranks(empty_df, make_documents(spark, corpus)).isEmpty()
    actual = importance_ranks(make_documents(spark, corpus), empty_df)
    assert_same_rows(rows(actual), reference_ranks(corpus, []))


def test_job_matches_reference(spark, small_tables):
    corpus = rows(
        queries.read_input_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    target = rows(queries.read_input_table(spark, small_tables, "benchmark"), "text")
    actual = queries.sample_by_benchmark_importance(spark, small_tables)
    columns = "doc_id", "n_features", "weight", "score", "rank"
    assert actual.dtypes == [(name, "bigint") for name in columns]
    assert_same_rows(
        rows(actual), reference_ranks(corpus, [text for (text,) in target])
    )


@pytest.mark.parametrize("run_rows", [300, 10_000])
def test_rank_rows_is_exact_and_balances_partitions_with_skewed_keys(spark, run_rows):
    rng = random.Random(0)
    pairs = [
        (int(rng.paretovariate(0.5)) % 10**9, rng.randint(-9, 9)) for _ in range(2000)
    ]
    pairs += [(7, 0)] * 1000 + [(2**63 - 1, -(2**63)), (-(2**63), 2**63 - 1), (0, 256)]
    ranked = rank_rows(table(spark, pairs, a=pa.int64(), b=pa.int64()), run_rows)
    actual = sorted(rows(ranked.select("rank", "a", "b", spark_partition_id())))
    assert [row[:3] for row in actual] == [
        (rank, *pair) for rank, pair in enumerate(sorted(pairs), 1)
    ]
    partition_sizes = Counter(row[3] for row in actual).values()
    assert len(partition_sizes) > 1 and max(partition_sizes) <= 2 * len(pairs) / len(
        partition_sizes
    )


def test_rank_rows_handles_single_row(spark):
    assert rows(rank_rows(spark.range(1))) == [(0, 1)]
