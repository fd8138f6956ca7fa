"""Tests for each stage of the corpus pipeline. The email address in the test data is synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pitchframe.llm import queries
from pitchframe.llm.segments import resolve_tokenizer_path
from pitchframe.runtime import materialize
from tests.compare import assert_same_rows, records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    list_scratch_tables,
    table,
    with_conflicting_columns,
)

LANGUAGES = ["en"] * 6 + ["de", "fr", "es"]
CLEAN = {seed: prose(seed, 80 + seed % 200, LANGUAGES[seed % 9]) for seed in range(450)}
JUNK = {seed: junk(seed, 80 + seed % 200) for seed in range(500, 580)}
DUPLICATES = {
    600: CLEAN[0],
    601: CLEAN[1].lower(),
    602: CLEAN[2].replace(". ", ".\n", 1),
}
PII_TEXTS = {610: f"{prose(610, 200)} ann@example.org {prose(611, 60)}"}
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(9, 60_000)], 700),
    (None, None),
    (3, CLEAN[3]),
    (3, CLEAN[3]),
]


def make_corpus(spark, texts):
    languages = {doc_id: LANGUAGES[doc_id % 9] for doc_id in CLEAN}
    doc_rows = [
        (doc_id, text, languages.get(doc_id), None, len(text) if text else None)
        for doc_id, text in texts
    ]
    string, int64 = pa.string(), pa.int64()
    docs = table(
        spark,
        doc_rows,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
    )
    return with_conflicting_columns(docs)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [
        (doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK] if doc_id % 5
    ]
    labels = table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32())
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir):
    docs = make_corpus(spark, (CLEAN | JUNK | DUPLICATES | PII_TEXTS).items())
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(records(docs))
    filtered, deduplicated, redacted, resampled, encoded = results

    assert {row["doc_id"] for row in filtered} == {*CLEAN, *DUPLICATES, *PII_TEXTS}
    assert sorted(row["doc_id"] for row in deduplicated) == [*CLEAN, *PII_TEXTS]
    texts = {row["doc_id"]: row["text"] for row in redacted}
    assert texts == CLEAN | {610: PII_TEXTS[610].replace("ann@example.org", "[EMAIL]")}
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)

    token_counts = Counter(
        row["lang"] or "en" for row in resampled for _ in row["text"].split()
    )
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.04)
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    decoded = [(row["doc_id"], tokenizer.decode(row["ids"])) for row in encoded]
    assert_same_rows(decoded, [(row["doc_id"], row["text"]) for row in resampled])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    # Deduplication drops four of the five texts without words, plus one duplicate row.
    n_dropped = 5 if name == "near_duplicates" else 0
    assert (
        len(rows(stage(spark, make_corpus(spark, EDGE_CASE_ROWS), data_dir)))
        == len(EDGE_CASE_ROWS) - n_dropped
    )
    assert rows(stage(spark, make_corpus(spark, []), data_dir)) == []


def test_pipeline_runs_end_to_end_on_sample_data(spark, small_tables):
    tables_before = list_scratch_tables(spark)
    result = rows(corpus_pipeline.run(spark, small_tables), "doc_id", "round_trip")
    assert len(list_scratch_tables(spark) - tables_before) == 1
    n_docs = queries.read_input_table(spark, small_tables, "documents").count()
    assert 0.4 * n_docs < len(set(result)) < 0.8 * n_docs and all(
        round_trip for _, round_trip in result
    )
