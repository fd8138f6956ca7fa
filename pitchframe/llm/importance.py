"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets, which are counted over the full corpus and
the full target. The log ratios of the two distributions form a lookup array, and a document's
weight is the sum of its features' entries. Adding Gumbel noise and taking the top scores samples
documents without replacement, in proportion to their importance.

Weights and scores are integer millinats (thousandths of a nat), so results do not depend on
summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
)

from pitchframe.llm.regular_sampling import rank_rows
from pitchframe.llm.tasks import (
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    temp_column_name,
    sum_over_batches,
    rebatch_by_text_size,
    get_text_buffers,
    text_slices,
)
from pitchframe.llm.words import TokenizedWords
from pitchframe.operators.scans import filter_at_scan
from pitchframe.runtime import advance_state, materialize_lookup, materialize

_MILLINATS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedFeatures:
    """Space-joined word n-grams of length 1 to `order`, hashed into buckets with CRC-32."""

    order: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.order < 1 or not 1 <= self.buckets <= 1 << 22:
            raise ValueError("Needs an order of at least 1, and 1 to 2^22 buckets.")

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can hold a bucket id."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def of(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_words and packed `features` for each row of `docs` (doc_id, text)."""

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, 1 << 20):
                words = TokenizedWords(batch["text"])
                columns = batch["doc_id"], words.counts, self._packed(words)
                yield pa.record_batch(list(columns), ["doc_id", "n_words", "features"])

        return map_batches(
            docs, extract_features, "doc_id long, n_words long, features binary"
        )

    def counts(self, features_df: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all rows."""

        def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
            chunks = self.unpacked(batch["features"])
            return sum(
                np.bincount(buckets, minlength=self.buckets) for buckets, _ in chunks
            )

        return sum_over_batches(
            features_df.select("features"), count_buckets, (1, self.buckets)
        )[0]

    def unpacked(self, packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket ids and row offsets for each size-bounded chunk of rows."""
        for row_slice in text_slices(packed):
            data, offsets = get_text_buffers(packed[row_slice])
            yield data.view(self.number_type), offsets // self.number_type.itemsize

    def _packed(self, words: TokenizedWords) -> pa.Array:
        n_words = len(words.spellings)
        space = pa.scalar(b" ", pa.large_binary())
        buckets = np.zeros((n_words, self.order), self.number_type)
        ngrams = words.spellings
        for shift in range(min(self.order, n_words)):
            if shift:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], words.spellings[shift:], space
                )
            encoded = ngrams.dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy(zero_copy_only=False)
            ngram_buckets = (
                np.fromiter(map(zlib.crc32, distinct_ngrams), np.uint32) % self.buckets
            )
            buckets[: len(ngrams), shift] = ngram_buckets[encoded.indices.to_numpy()]
        words_remaining = words.offsets[words.owners + 1] - np.arange(n_words)
        within_doc = np.arange(self.order) < words_remaining[:, None]
        offsets = (
            sizes_to_offsets(within_doc.sum(axis=1))[words.offsets]
            * self.number_type.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(buckets[within_doc]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words.counts), buffers)


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: float = 10,
    min_words: int = 20,
    features: HashedFeatures = HashedFeatures(),
    seed: int = 2024,
) -> DataFrame:
    """Score each row of `docs` (doc_id, text) against the `target` texts and rank the top rows.

    Returns doc_id, n_features, weight, score and rank for every row. A bucket's log ratio is the
    floor of 1000 ln(p / q), where p and q are its relative frequencies in the target and the corpus
    with add-one smoothing. `weight` sums the log ratios of a text's features, and `score` adds
    noise that depends only on `seed` and doc_id. Of the rows with at least `min_words` words,
    `percent` are sampled, rounded down. Their `rank` starts at 1 and is ordered by descending
    score, then ascending doc_id. All other rows have a null rank.

    Texts of any length are read once, in full, and never shuffled. A null or empty text has weight
    0. Duplicate rows are counted separately and get consecutive ranks. Null ids share the same
    noise and sort last in ties. An empty target is treated as a uniform distribution, an empty
    corpus returns no rows, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("`percent` must lie between 0 and 100.")
    target = select_id_and_text(target.select(lit(None).alias("doc_id"), "text"))

    def score_docs(features_df: DataFrame) -> DataFrame:
        log_ratios = _compute_log_ratios(
            features.counts(features.of(target)), features.counts(features_df)
        )
        return _compute_importance_weights(
            features_df, features, log_ratios
        ).withColumn("score", _add_gumbel_noise("weight", seed))

    scored = advance_state(
        materialize(features.of(select_id_and_text(docs))), score_docs
    )
    has_min_words = col("n_words") >= min_words
    sample_size = math.floor(
        Fraction(str(percent)) * scored.where(has_min_words).count() / 100
    )
    candidates = scored.where(has_min_words).selectExpr(
        *(
            "-score AS loss",
            "bigint(doc_id IS NULL) AS unnamed",
            "coalesce(doc_id, 0) AS id",
        ),
        *("n_features", "weight"),
    )
    ranked = rank_rows(candidates).selectExpr(
        *(
            "if(unnamed = 0, id, NULL) AS doc_id",
            "n_features",
            "weight",
            "-loss AS score",
        ),
        f"if(rank <= {sample_size}, rank, NULL) AS rank",
    )
    return ranked.unionByName(
        scored.where(~has_min_words).drop("n_words"), allowMissingColumns=True
    )


def resample_towards(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Filter `docs` to the doc_ids sampled by `importance_ranks`, preserving all columns.

    Rows with the same id, including null, are kept or dropped together.
    """
    sampled_id_col = temp_column_name()
    sampled = importance_ranks(docs, target, **options).where("rank IS NOT NULL")
    sampled_ids = materialize_lookup(
        sampled.select(col("doc_id").alias(sampled_id_col)).distinct()
    )
    join_condition = col("doc_id").eqNullSafe(col(sampled_id_col))
    return filter_at_scan(
        docs, lambda df: df.join(sampled_ids, join_condition, "left_semi")
    )


def _compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    target_counts = target_counts + 1
    corpus_counts = corpus_counts + 1
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(_MILLINATS_PER_NAT * np.log(ratios)).astype(np.int64)


def _compute_importance_weights(
    features_df: DataFrame, features: HashedFeatures, log_ratios: np.ndarray
) -> DataFrame:
    def sum_log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_totals = [
                np.diff([offsets, sizes_to_offsets(log_ratios[buckets])[offsets]])
                for buckets, offsets in features.unpacked(batch["features"])
            ]
            columns = [batch["doc_id"], batch["n_words"], *np.hstack(chunk_totals)]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    return map_batches(
        features_df,
        sum_log_ratios,
        "doc_id long, n_words long, n_features long, weight long",
    )


def _add_gumbel_noise(weight_col: str, seed: int) -> Column:
    """Add standard Gumbel noise to the weight, derived from a hash so retries are deterministic."""
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hash_value = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return col(weight_col) + floor(
        -_MILLINATS_PER_NAT * ln(-ln((hash_value + 0.5) / 2**32))
    )
