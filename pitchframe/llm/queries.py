"""Ready-to-run jobs built on the operators. Each takes a SparkSession and an input directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (text) and
`embeddings` (vec_id, embedding, label). Every job returns its full result for the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pitchframe.llm.bit_sliced import top_inner_products
from pitchframe.llm.cross_entropy import cross_entropy_difference
from pitchframe.llm.domains import fit_domain_classifier, sample_labelled_examples
from pitchframe.llm.importance import importance_ranks
from pitchframe.llm.labelers import BASE_KINDS
from pitchframe.llm.licenses import scan_licenses
from pitchframe.llm.mixing import Mixture, fit_mixture
from pitchframe.llm.personal_data import find_personal_data
from pitchframe.llm.quality import score_quality
from pitchframe.llm.segments import resolve_tokenizer_path
from pitchframe.llm.sentence_pieces import encode_pieces
from pitchframe.llm.sentence_spans import remove_repeated_spans
from pitchframe.llm.simhash import simhash_groups
from pitchframe.llm.subspace_join import near_duplicate_vectors
from pitchframe.llm.token_files import read_token_files, write_token_files
from pitchframe.runtime import materialize_lookup, resolve_output_dir

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
QUALITY_THRESHOLD = 0.3
SIMHASH_SETTINGS = {"shingle_words": 4, "max_distance": 4}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_input_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet input table from any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Flag the 20% of ids whose labels must not be used for training. Null ids are not held out."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_input_table(spark, data_dir, "labels").where(
        ~is_held_out(col("doc_id"))
    )


def fit_language_mixture(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = LANGUAGE_WEIGHTS
) -> Mixture:
    """Fit sampling rates to the language `weights`. Only labelled documents' `lang` is trusted."""
    classifier = fit_domain_classifier(
        sample_labelled_examples(docs, labels, "lang"), list(weights)
    )
    return fit_mixture(docs, classifier, weights)


def compute_mixing_rates(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = LANGUAGE_WEIGHTS
) -> DataFrame:
    """Compute per-document sampling rates that give each language its target token share."""
    docs = read_input_table(spark, data_dir, "documents")
    return fit_language_mixture(
        docs, read_training_labels(spark, data_dir), weights
    ).rates()


def encode_with_sentencepiece(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_input_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), verify=True
    )


def score_target_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    docs = read_input_table(spark, data_dir, "documents")
    high_quality_ids = materialize_lookup(
        read_training_labels(spark, data_dir).where("quality = 1").select("doc_id")
    )
    return cross_entropy_difference(
        docs, docs.join(high_quality_ids, "doc_id", "left_semi")
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id in its near-duplicate group."""
    groups = simhash_groups(
        read_input_table(spark, data_dir, "documents"), **SIMHASH_SETTINGS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report the removals per document."""
    return remove_repeated_spans(read_input_table(spark, data_dir, "documents"))


def export_and_index_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them for each document's offset and checksum."""
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    docs = read_input_table(spark, data_dir, "documents")
    write_token_files(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    tokens_df = read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


TOP_MATCHES_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def find_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vec_id divisible by 50."""
    vectors = read_input_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256.0
    )


def build_personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the base spans."""

    def serialize_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    spans_df = find_personal_data(read_input_table(spark, data_dir, "documents"))
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine threshold 0.98, its group and keep flag."""
    return near_duplicate_vectors(
        read_input_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    docs = read_input_table(spark, data_dir, "documents")
    return score_quality(docs, read_training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def sample_by_benchmark_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance for `benchmark` and its rank if it is in the 10% sample."""
    docs, target = (
        read_input_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return importance_ranks(docs, target, percent=10, min_words=20, seed=2024)


LICENSE_PHRASES_SQL = r"""
WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
        ('cc by', 'cc-by'), ('mit license', 'mit')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
        lambda i: words[i + 1] = sought[1] AND words[i + 1 : i + len(sought)] = sought)) AS place
    FROM split
    JOIN (SELECT string_split(phrase, ' ') AS sought, label FROM phrases)
        ON list_contains(words, sought[1])
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of exact phrase matches (base findings)."""
    licenses_df = scan_licenses(
        read_input_table(spark, data_dir, "documents"), threshold=0.8
    )
    phrase_matches = F.filter("findings", lambda finding: finding["is_phrase"])
    return licenses_df.withColumn("base", phrase_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
