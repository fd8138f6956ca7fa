"""Tests that operators keep only the scratch tables their result reads and never delete their input."""

from __future__ import annotations

from pathlib import Path

import pytest

from pitchframe import llm
from pitchframe.runtime import materialize
from tests.compare import rows
from tests.llm.corpora import (
    make_documents,
    make_embeddings,
    prose,
    list_scratch_tables,
)


def get_input_tables(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def texts(spark):
    return make_documents(
        spark, [(doc_id, prose(doc_id % 4, 60)) for doc_id in range(6)]
    )


def vectors(spark):
    return make_embeddings(
        spark, [(vec_id, [1.0, vec_id / 100], 0) for vec_id in range(6)]
    )


@pytest.mark.parametrize(
    "table, operator, count",
    [
        (texts, llm.simhash_groups, 6),
        (texts, llm.drop_near_duplicates, 4),
        (texts, llm.remove_repeated_spans, 6),
        (
            texts,
            lambda docs: llm.score_quality(
                docs, docs.selectExpr("doc_id", "1 AS quality")
            ),
            6,
        ),
        (vectors, llm.near_duplicate_vectors, 6),
        (
            vectors,
            lambda embeddings: llm.top_inner_products(embeddings, embeddings, k=2),
            12,
        ),
        (
            vectors,
            lambda embeddings: llm.mine_hard_negatives(embeddings, embeddings),
            0,
        ),
        (texts, lambda docs: llm.importance_ranks(docs, docs), 6),
    ],
    ids=[
        "groups",
        "unique",
        "spans",
        "quality",
        "near_vectors",
        "search",
        "mining",
        "ranks",
    ],
)
def test_cleans_up_intermediate_tables_and_preserves_input(
    spark, table, operator, count
):
    input_df = materialize(table(spark))
    tables_before = list_scratch_tables(spark)
    result = operator(input_df)
    assert list_scratch_tables(spark) == tables_before | get_input_tables(result)
    assert (len(rows(result)), input_df.count()) == (count, 6)
