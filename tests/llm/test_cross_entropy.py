"""Test cross-entropy difference scoring against pure-Python reference n-gram models."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from pitchframe.llm import cross_entropy_difference, queries
from pitchframe.llm.count_exchange import CountExchange, read_totals
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose

TARGET = [*(prose(seed, 80) for seed in range(40)), None, ""]


def reference_scores(corpus, target, order, smoothing=1000.0):
    def tokenize(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+|[^ \t-\r]", (text or "").lower())

    datasets = target, [text for _, text in corpus]
    word_counts = [
        Counter(word for text in texts for word in tokenize(text)) for texts in datasets
    ]
    vocabulary = {
        word for counts in word_counts for word, count in counts.items() if count >= 2
    }
    padding = ["<end>"] * max(order - 1, 1)

    def tokenize_and_pad(text):
        tokens = (
            word if word in vocabulary else "<unknown>" for word in tokenize(text)
        )
        return [*padding, *tokens, *padding]

    def count_ngrams(texts):
        return Counter(
            tuple(tokens[end - size : end])
            for tokens in map(tokenize_and_pad, texts)
            for end in range(len(padding) + 1, len(tokens) + 1)
            for size in range(order + 1)
        )

    models = count_ngrams(target), count_ngrams(text for _, text in corpus)

    def compute_cross_entropy(model, held_out, tokens):
        scale = min(counts[()] for counts in models) / model[()]
        losses = []
        for end in range(len(padding) + 1, len(tokens) - len(padding) + 2):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in (
                tuple(tokens[end - size : end]) for size in range(1, order + 1)
            ):
                ngram_count, context_count = (
                    scale * (model[key] - held_out[key]) for key in (ngram, ngram[:-1])
                )
                probability = (ngram_count + smoothing * probability) / (
                    context_count + smoothing
                )
            losses.append(-math.log2(probability))
        return sum(losses) / len(losses)

    for doc_id, text in corpus:
        held_out = count_ngrams(
            doc for doc in target if (doc or "") == (text or "")
        ), count_ngrams([text])
        target_loss, background_loss = (
            compute_cross_entropy(*pair, tokenize_and_pad(text))
            for pair in zip(models, held_out)
        )
        yield doc_id, len(
            tokenize(text)
        ) + 1, target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference(spark, order):
    texts = [prose(100 + seed, 60, lang) for seed in range(15) for lang in ("en", "de")]
    texts += [text for text in EDGE_CASE_TEXTS if "İ" not in (text or "")] + [
        prose(9, 30_000)
    ]
    corpus = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (99, TARGET[0])]
    target = make_documents(spark, enumerate(TARGET)).drop("doc_id")
    scored = cross_entropy_difference(
        make_documents(spark, corpus), target, order=order
    )
    assert_same_rows(rows(scored), list(reference_scores(corpus, TARGET, order)))


@pytest.mark.parametrize("order", [2, 3])
def test_preserves_ngram_context_across_segments_of_long_text(spark, order):
    corpus = list(enumerate([prose(1, 50), prose(2, 300_000), "", prose(3, 50, "de")]))
    docs = make_documents(spark, corpus).coalesce(1)
    scored = cross_entropy_difference(
        docs, make_documents(spark, enumerate(TARGET)), order=order
    )
    assert_same_rows(rows(scored), list(reference_scores(corpus, TARGET, order)))


def test_distinguishes_rare_words_with_large_target(spark):
    target = [*(prose(seed, 25_000) for seed in range(10)), "seldom seldom"]
    corpus = list(
        enumerate(
            ["seldom", "seldom", "elsewhere", "elsewhere", "once", prose(20, 500)]
        )
    )
    scored = cross_entropy_difference(
        make_documents(spark, corpus), make_documents(spark, enumerate(target))
    )
    actual = sorted(rows(scored))
    in_target, only_in_corpus, unknown = (actual[doc_id][-1] for doc_id in (0, 2, 4))
    assert in_target < only_in_corpus != unknown
    assert_same_rows(actual, list(reference_scores(corpus, target, 2)))


def test_scores_are_independent_of_exchange_depth(spark):
    corpus = [(seed, prose(seed, 80)) for seed in range(30, 70)]
    inputs = make_documents(spark, corpus), make_documents(spark, enumerate(TARGET))
    scored = cross_entropy_difference(*inputs, exchange=CountExchange(fan_out=3))
    assert_same_rows(rows(scored), list(reference_scores(corpus, TARGET, 2)))


def test_exchange_bounds_fan_out_per_chunk(spark):
    hashes = np.unique(np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64))

    def count_hashes(row):
        chunk_hashes = hashes[:: row["chunk"][0].as_py()]
        return chunk_hashes, np.ones((1, len(chunk_hashes)), np.int64)

    chunks = spark.range(1, 13, 1, 3).toDF("chunk")
    responses = (
        CountExchange(hashes_per_node=150, fan_out=4)
        .totals(chunks, count_hashes, 9000)
        .toArrow()
    )
    expected = sum(np.arange(len(hashes)) % step == 0 for step in range(1, 13))
    for step in range(1, 13):
        chunk_responses = responses.filter(pc.field("sender") == step)
        assert len(chunk_responses) == 4 and read_totals(chunk_responses).tolist() == [
            expected[::step].tolist()
        ]


def test_texts_similar_to_target_score_lowest(spark):
    corpus = [
        (seed, prose(500 + seed, 120, "en" if seed < 10 else "fr"))
        for seed in range(40)
    ]
    scored = cross_entropy_difference(
        make_documents(spark, corpus), make_documents(spark, enumerate(TARGET))
    )
    assert {
        doc_id for _, doc_id in sorted(rows(scored, "score", "doc_id"))[:10]
    } == set(range(10))


def test_empty_tables(spark):
    docs = make_documents(spark, enumerate(TARGET[:3]))
    empty_df = make_documents(spark, [])
    assert cross_entropy_difference(empty_df, docs).isEmpty()
    assert rows(cross_entropy_difference(docs, empty_df), "score") == [(0.0,)] * 3


def test_job_ranks_high_quality_documents_first_in_train_and_holdout_sets(
    spark, large_tables
):
    labels = queries.read_input_table(spark, large_tables, "labels")
    scored = queries.score_target_similarity(spark, large_tables).join(labels, "doc_id")
    actual = rows(scored.select("score", "quality", queries.is_held_out(col("doc_id"))))
    scores, quality, held_out = np.array(sorted(actual)).T
    train_good, holdout_good, holdout_bad = (
        scores[(quality == label) & (held_out == split)]
        for label, split in ((1, 0), (1, 1), (0, 1))
    )
    assert (holdout_good[:, None] < holdout_bad).mean() > 0.8
    assert abs(train_good.mean() - holdout_good.mean()) < 0.2
    assert held_out[:500].mean() == pytest.approx(held_out.mean(), abs=0.06)
