"""Near-duplicate detection with SimHash (Charikar, 2002), using `hamming_trie` to find edges."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64

from pitchframe.llm.hamming_trie import find_hamming_edges
from pitchframe.llm.links import with_component_ids
from pitchframe.llm.tasks import temp_column_name, make_text_udf
from pitchframe.operators.scans import filter_at_scan
from pitchframe.runtime import advance_state, materialize_and_release, materialize

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def fingerprint(
    spark: SparkSession, text: str | Column, shingle_words: int = 4
) -> Column:
    """Compute the 64-bit SimHash of the full text as a long column.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    `shingle_words` space-joined words is hashed with XXH64; a shorter text is a single shingle. A
    bit is set if it is set in more than half of the hashes. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(_simhash(content, shingle_words) for content in contents)
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(spark, compute_fingerprints, "long")(text)


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_pair_rows: int = 4096,
) -> DataFrame:
    """Cluster `docs` (doc_id, text), returning doc_id, fingerprint and component_id for each row.

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is
    the minimum doc_id in the row's connected component. The search is exact. Texts are read once,
    in full, and never shuffled. Identical fingerprints are deduplicated before comparison.

    Null and empty texts have fingerprint 0, which is matched normally. Rows with duplicate ids are
    separate documents. Null ids are ignored when choosing `component_id`, so it is null only if all
    ids in the component are null. Other columns are ignored. Empty input returns no rows.
    """
    node = fingerprint(docs.sparkSession, "text", shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(col("doc_id").cast("long").alias("id"), node)
    )
    components = materialize_and_release(
        lambda: _cluster_fingerprints(fingerprints, max_distance, max_pair_rows)
    )
    return fingerprints.join(components, "node").selectExpr(
        "id AS doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_pair_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, preserving all columns.

    The row with the minimum doc_id is kept. Null ids sort last, ties are broken by a row hash, and
    identical rows are reduced to one. For large Parquet tables, texts are filtered at scan time
    and never shuffled.
    """
    # Identify rows by id and content hash, because row position can change between scans.
    doc_id = col("doc_id").cast("long")
    row_hash = xxhash64(struct("*").cast("string"), col("text").isNull())
    row_key = struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), row_hash.alias("content")
    )
    node = fingerprint(docs.sparkSession, "text", shingle_words).alias("node")
    key_col = temp_column_name()
    row_num_col = temp_column_name()

    def select_canonical_keys(fingerprints: DataFrame) -> DataFrame:
        components = _cluster_fingerprints(fingerprints, max_distance, max_pair_rows)
        return components.select(
            col("component_id").cast("string").alias(key_col)
        ).distinct()

    canonical_keys = advance_state(
        materialize(docs.select(row_key.alias("id"), node)), select_canonical_keys
    )

    def keep_canonical_rows(df: DataFrame) -> DataFrame:
        # Spark limits each task to one row per key before the shuffle, and the join reuses that
        # shuffle. A struct key's stored nullability differs and prevents this, so use a string.
        numbered = df.withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        return numbered.where(col(row_num_col) == 1).join(
            canonical_keys, key_col, "left_semi"
        )

    return filter_at_scan(
        docs.withColumn(key_col, row_key.cast("string")), keep_canonical_rows
    ).drop(key_col)


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_pair_rows: int
) -> DataFrame:
    """Return (node, component_id) for each distinct fingerprint in `fingerprints` (id, node)."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("least_id")))
    edges = materialize(
        find_hamming_edges(nodes.select("node"), max_distance, max_pair_rows)
    )
    return with_component_ids(nodes, edges)


def _simhash(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
