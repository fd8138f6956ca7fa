"""Store a corpus as a single Huffman-coded stream of token ids, sorted by ascending doc_id.

A token file directory contains:

- `segments/`: one Parquet file per shard, range-partitioned by doc_id. Each row is a segment of
  whole documents: its `shard`, its `offset` in tokens from the start of the shard, the documents'
  `doc_ids` and `lengths`, the encoded `payload`, and `checkpoints`, the bit offset of each block.
- `shards/`: the `start` offset of each `shard` in the full stream.
- `code.json`: the code length of each token id and the number of tokens per block. It is written
  last as a commit marker, so a directory without it is incomplete.

Each block can be decoded independently from its checkpoint and the code lengths.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from pitchframe.llm.bulk_tokenizer import BulkTokenizer
from pitchframe.llm.huffman import HuffmanCode, compute_limited_code_lengths
from pitchframe.llm.tasks import (
    to_list_array,
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    pack_ids,
    slices_by_size,
    rebatch_by_text_size,
    unpack_ids,
)
from pitchframe.runtime import core_count, materialize, release
from pitchframe.sources import files

_IDS_PER_SEGMENT = 1 << 20
_SEGMENT_SCHEMA = (
    "shard int, offset long, size long, doc_ids array<long>, lengths array<long>,"
    " checkpoints array<long>, payload binary"
)
# Megabyte-sized rows need small row groups, or a read batch would hold hundreds of them.
_SEGMENT_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    max_bits: int = 18,
    block_ids: int = 512,
    shard_ids: int = 1 << 24,
) -> None:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and write to a new directory `path`.

    `tokenizer_path` is a `tokenizers` library file on the driver. No special tokens are added. The
    Huffman code is optimal for the corpus-wide token counts, with code lengths capped at
    `max_bits`. Each shard holds about `shard_ids` tokens. Texts are tokenized once, and only packed
    ids are shuffled.

    A null or empty text is encoded as just `end_id`, and documents never span segments. Duplicate
    rows are retained. Rows with the same doc_id are ordered by a hash of their token ids, and null
    doc_ids sort last. Other columns are ignored. Empty input produces a directory with no segments.
    """
    spark = docs.sparkSession
    tokenized = materialize(_tokenize(docs, tokenizer_path, end_id))
    counts = _aggregate_token_counts(tokenized)
    code = HuffmanCode(compute_limited_code_lengths(counts, max_bits))

    sort_keys = asc_nulls_last("doc_id"), "content", "serial"
    num_shards = max(math.ceil(counts.sum() / shard_ids), core_count(docs))
    partitioned = (
        tokenized.where("packed IS NOT NULL")
        .drop("counts")
        .repartitionByRange(num_shards, *sort_keys)
    )
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    segments = _segments(sorted_docs, code, block_ids)
    segments.write.options(**_SEGMENT_FILE_OPTIONS).parquet(f"{path}/segments")
    release(tokenized)

    written_segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    shard_sizes = written_segments.groupBy("shard").agg(F.sum("size").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("start")).write.parquet(
        f"{path}/shards"
    )
    header = {
        "block_ids": block_ids,
        "end_id": end_id,
        "code_lengths": code.lengths.tolist(),
    }
    files.write_text(spark, f"{path}/code.json", json.dumps(header))


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read a token file directory as one row per document: doc_id, start, n_tokens and ids.

    `start` is the document's token offset in the stream. Each document includes its end id. `ids`
    is an array or, with `as_bytes`, little-endian uint32 bytes that a trainer can memory-map.
    """
    header = files.read_text(spark, f"{path}/code.json")
    if header is None:
        raise FileNotFoundError(f"{path} holds no finished token files.")
    header = json.loads(header)
    code = HuffmanCode(header["code_lengths"])
    block_ids = header["block_ids"]

    def decode_segment(segment: dict[str, pa.Scalar]) -> pa.RecordBatch:
        offsets = sizes_to_offsets(segment["lengths"].values.to_numpy())
        checkpoints = segment["checkpoints"].values.to_numpy()
        ids = code.decode(segment["payload"].as_py(), checkpoints, block_ids).ravel()[
            : offsets[-1]
        ]
        return pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": offsets[:-1]
                + segment["start"].as_py()
                + segment["offset"].as_py(),
                "n_tokens": segment["lengths"].values,
                "ids": (
                    _to_binary_array(ids, offsets)
                    if as_bytes
                    else to_list_array(ids, offsets)
                ),
            }
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield decode_segment(dict(zip(batch.column_names, values)))

    # Small enough to broadcast: one row per shard, bounded by the write job's task count.
    shards = broadcast(
        spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    )
    segments = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{path}/segments")
        .join(shards, "shard")
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        segments,
        decode_batches,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = map(pa.py_buffer, ((offsets * 4).astype(np.int32), ids.astype("<u4")))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return one row of `packed` ids per document, plus one row of token `counts` per task."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(BulkTokenizer(tokenizer_json))
    column_types = {
        "doc_id": pa.int64(),
        "length": pa.int64(),
        "packed": pa.binary(),
        "counts": pa.list_(pa.int64()),
    }

    def make_batch(num_rows: int, **columns) -> pa.RecordBatch:
        arrays = {
            name: columns.get(name, pa.nulls(num_rows, dtype))
            for name, dtype in column_types.items()
        }
        return pa.record_batch(arrays, schema=pa.schema(column_types))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in rebatch_by_text_size(batches):
            ids, offsets = tokenizer.value.encode(batch["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
            packed = [pack_ids(document) for document in np.split(ids, offsets[1:-1])]
            yield make_batch(
                len(batch),
                doc_id=batch["doc_id"],
                length=np.diff(offsets),
                packed=packed,
            )
        yield make_batch(1, counts=[counts])

    schema = "doc_id long, length long, packed binary, counts array<long>"
    # `serial` breaks ties so that range partitioning can split duplicate rows across shards.
    return map_batches(select_id_and_text(docs), tokenize_batches, schema).withColumns(
        {"content": xxhash64("packed"), "serial": monotonically_increasing_id()}
    )


def _aggregate_token_counts(tokenized: DataFrame) -> np.ndarray:
    """Collect the total count of each token id. The result is bounded by the vocabulary size."""
    partial_counts = tokenized.select(posexplode("counts").alias("id", "count")).where(
        "count > 0"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = totals["count"].to_numpy()
    return counts


def _segments(sorted_docs: DataFrame, code: HuffmanCode, block_ids: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for segment_slice in slices_by_size(
                sizes_to_offsets(batch["length"].to_numpy()), _IDS_PER_SEGMENT
            ):
                documents = batch[segment_slice]
                ids = np.concatenate(
                    list(map(unpack_ids, documents["packed"].to_pylist()))
                )
                payload, checkpoints = code.encode(ids, block_ids)
                list_offsets = [0, len(documents)]
                yield pa.record_batch(
                    {
                        "shard": documents["shard"][:1],
                        "offset": [offset],
                        "size": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            list_offsets, documents["doc_id"]
                        ),
                        "lengths": pa.ListArray.from_arrays(
                            list_offsets, documents["length"]
                        ),
                        "checkpoints": [checkpoints],
                        "payload": [payload],
                    }
                )
                offset += len(ids)

    return map_batches(sorted_docs, encode_batches, _SEGMENT_SCHEMA)
