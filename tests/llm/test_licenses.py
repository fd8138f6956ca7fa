"""Tests for the license scan against a brute-force comparison of all blocks and templates."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import keep_licensed, queries, scan_licenses
from pitchframe.llm.containment_join import PrefixIndex, TokenSets
from pitchframe.llm.license_templates import NOTICES, TEMPLATES, Notice, Phrase
from tests.compare import assert_same_rows, records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents,
    reference_words,
    prose,
)

SETS = st.sets(st.integers(0, 14), min_size=1)


def reference_findings(text: str | None, threshold: Fraction):
    words = reference_words(text)
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    for template in TEMPLATES:
        template_words, matches = reference_words(template.text), []
        if isinstance(template, Phrase):
            starts = (
                i
                for i in range(len(words))
                if words[i : i + len(template_words)] == template_words
            )
            matches = [(True, True, 1.0, i, i + len(template_words)) for i in starts]
        elif words:
            stride = max(8, 2 ** math.ceil(math.log2(len(template_words))))
            required = reference_words(template.required)
            forbidden = reference_words(template.barred)
            for start in range(0, max(len(words) - stride, 1), stride):
                end = min(start + 2 * stride, len(words))
                block = set(words[start:end])
                containment = Fraction(
                    len(block.intersection(template_words)), len(set(template_words))
                )
                if containment >= threshold:
                    confirmed = block.issuperset(required) and block.isdisjoint(
                        forbidden
                    )
                    matches.append((False, confirmed, float(containment), start, end))
        for row in matches:
            yield template.label, *row, word_spans[row[-2]][0], word_spans[row[-1] - 1][
                1
            ]


def perturb_text(rng: random.Random, text: str) -> str:
    """Return a synthetic variant of a notice with random word deletions and insertions."""
    retained_words = (word for word in text.split() if rng.random() > 0.12)
    return " ".join(
        f"{word} é😀" if rng.random() < 0.1 else word for word in retained_words
    )


@settings(deadline=None)
@given(st.lists(SETS | st.just(set())), st.lists(SETS, min_size=1), st.floats(0.05, 1))
def test_containment_join_matches_brute_force(blocks, templates, threshold):
    min_overlap = np.array(
        [math.ceil(threshold * len(template)) for template in templates]
    )
    matches = PrefixIndex(TokenSets.of(templates), min_overlap).join(
        TokenSets.of(blocks)
    )
    assert sorted(zip(*matches)) == [
        (block_idx, template_idx, len(block & template) / len(template))
        for block_idx, block in enumerate(blocks)
        for template_idx, template in enumerate(templates)
        if len(block & template) >= min_overlap[template_idx]
    ]


def test_each_filter_prunes_a_candidate():
    index = PrefixIndex(TokenSets.of([range(10, 20), [40, 41]]), np.array([8, 2]))
    no_rare_token = range(13, 30)
    too_short = range(10, 17)
    too_few_remaining = [*range(6), 12, 13, 14]
    blocks = TokenSets.of([no_rare_token, too_short, too_few_remaining, range(12, 20)])
    assert index.candidates(blocks)[0].tolist() == [3]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_findings_match_brute_force_on_edge_cases(any_session, threshold):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY cc by_cc\nBY " * 20,
        "cc",
        "by mit",
        "license by cc",
        "MİT LICENSE",
    ]
    for seed, template in enumerate([*TEMPLATES] * 3):
        context = (
            prose(seed + seed_offset, rng.randrange(50), "de")
            for seed_offset in (0, 1000)
        )
        texts.append(f" {perturb_text(rng, template.text)} ".join(context))
    corpus = [*enumerate(texts), (30, texts[30]), (None, texts[31])]
    scanned = records(
        scan_licenses(make_documents(any_session, corpus), threshold=float(threshold))
    )
    word_counts = [(doc_id, len(reference_words(text))) for doc_id, text in corpus]
    assert_same_rows([(row["doc_id"], row["n_words"]) for row in scanned], word_counts)
    assert_same_rows(
        [
            (row["doc_id"], *finding.values())
            for row in scanned
            for finding in row["findings"]
        ],
        [
            (id_, *row)
            for id_, text in corpus
            for row in reference_findings(text, Fraction(threshold))
        ],
    )


def test_each_notice_gets_only_its_own_label(spark):
    corpus = [
        (i, f"{prose(i, i)} {notice.text} {prose(0, 30)}")
        for i, notice in enumerate(NOTICES)
    ]
    actual = rows(
        scan_licenses(make_documents(spark, corpus), NOTICES),
        "doc_id",
        "labels",
        "score",
    )
    assert sorted(actual) == [
        (i, [notice.label], 1.0) for i, notice in enumerate(NOTICES)
    ]


def test_multi_pass_scan_matches_default_scan(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(template.text for template in reversed(TEMPLATES)),
    ]
    docs = make_documents(spark, enumerate(texts))
    multi_pass_df = scan_licenses(docs, words_per_pass=200)
    assert sorted(rows(multi_pass_df)) == sorted(rows(scan_licenses(docs)))


def test_detects_reworded_notice_at_end_of_long_text(spark):
    reworded = (
        "Use and redistribution, in binary or source form, with or without modification, is"
        " permitted provided the following conditions are met."
    )
    long_text = prose(1, 300_000)
    corpus = [
        (1, f"{long_text} {reworded}"),
        (2, long_text),
        (3, "Released under the Acme License."),
    ]
    actual = sorted(
        rows(scan_licenses(make_documents(spark, corpus)), "doc_id", "labels", "score")
    )
    assert actual == [(1, ["bsd"], 17 / 19), (2, [], 0.0), (3, [], 0.0)]


@pytest.mark.parametrize(
    "allowed, keep_unlabelled, kept",
    [
        ({"mit", "cc-by"}, True, [1, 2, 5, 6, 7]),
        (["mit"], False, [1]),
        ((), True, [5, 6, 7]),
    ],
)
def test_keeps_only_documents_with_allowed_licenses(
    spark, allowed, keep_unlabelled, kept
):
    mit = "Released under the MIT License."
    cc_by = "Licensed under CC BY 4.0."
    texts = [
        mit,
        cc_by,
        "Licensed under CC BY-NC 4.0.",
        f"{mit} All rights reserved.",
        prose(1, 50),
    ]
    corpus = [
        *enumerate([*texts, "", None], 1),
        (1, mit),
        (None, mit),
        (None, texts[2]),
    ]
    docs = make_documents(spark, corpus)
    filtered_df = keep_licensed(docs, allowed, keep_unlabelled=keep_unlabelled)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        rows(filtered_df, "doc_id", "text"), [row for row in corpus if row[0] in kept]
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = make_documents(spark, [])
    assert (
        scan_licenses(empty_df).isEmpty() and keep_licensed(empty_df, ["mit"]).isEmpty()
    )
    with pytest.raises(ValueError, match="MIT"):
        keep_licensed(empty_df, ["MIT"])
    for templates in ([], [Notice("blank", "...")]):
        with pytest.raises(ValueError, match="templates"):
            scan_licenses(empty_df, templates)


def test_license_report_matches_sql_and_adds_labels(spark, small_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_tables}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(queries.LICENSE_PHRASES_SQL))
    actual = queries.license_report(spark, small_tables).toArrow()
    assert actual.schema.names == [*expected.schema.names, "labels", "score"]
    assert actual.schema.types[:-2] == expected.schema.types
    assert_same_rows(rows(actual, *expected.schema.names), rows(expected))
    label_pairs = set(rows(actual, "base_labels", "labels"))
    assert {
        ("", ""),
        ("cc-by", "cc-by,cc-by-nc"),
        ("", "all-rights-reserved"),
    } < label_pairs
    assert all(
        set(base.split(",")) <= {"", *labels.split(",")} for base, labels in label_pairs
    )
