"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, resample, tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
all rows of `docs`. All stages but the last preserve the input columns, including any extra ones.
Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from pitchframe.llm import (
    drop_low_quality,
    drop_near_duplicates,
    encode_pieces,
    queries,
    redact_personal_data,
)
from pitchframe.llm.segments import resolve_tokenizer_path
from pitchframe.runtime import advance_state


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Classification depends only on the text, so duplicate rows get the same result. Null text is
    treated as empty. If no document has a label, all documents are kept.
    """
    return drop_low_quality(
        docs, queries.read_training_labels(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest doc_id in each near-duplicate cluster.

    Null and empty texts form one cluster. Null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH_SETTINGS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars` to the new length.

    All rows are kept, including duplicates. Null text stays null and keeps its `n_chars`.
    """
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each language reaches its target token share.

    Upsampled copies keep their doc_id. Null and empty texts are sampled at the rate of an average
    document, and identical rows are sampled equally often. If no document has both a label and a
    `lang`, each is kept exactly once.
    """
    return queries.fit_language_mixture(
        docs, queries.read_training_labels(spark, sf_dir)
    ).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning doc_id, token ids, n_pieces and a round-trip flag.

    Null or empty text produces no token ids. Duplicate rows are each encoded.
    """
    return encode_pieces(docs, resolve_tokenizer_path(queries.PIECE_MODEL), verify=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("mixing", mix_languages),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, each reading the previous stage's Parquet output.

    A stage's tables are deleted once the next stage is written, so scratch space holds at most two
    copies of the corpus.
    """
    docs = queries.read_input_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = advance_state(docs, lambda df: stage(spark, df, sf_dir))
    return docs
