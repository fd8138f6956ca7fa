"""Aggregate hash counts across a corpus and return the global totals to each chunk.

Each chunk sends its sorted, distinct hashes and their counts to aggregation nodes, which are
partitioned by hash range, and receives the totals in the same order. The numbers of chunks and
nodes both grow with the corpus. To keep messages large, each sender writes to at most `fan_out`
nodes; beyond that, aggregation uses multiple levels. Each node then sums a group of senders and
forwards the partial counts to the next level, which has narrower ranges and larger groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pitchframe.llm.tasks import map_batches
from pitchframe.runtime import core_count

# Sorted distinct hashes, and a count matrix with one row per metric and one column per hash.
HashCounts = tuple[np.ndarray, np.ndarray]

_REQUEST_SCHEMA = "sender long, node int, hashes binary, counts array<binary>"
_RESPONSE_SCHEMA = "sender long, node int, totals array<binary>"


@dataclass(frozen=True)
class CountExchange:
    """Sizing parameters for the exchange. They affect the execution plan but never the totals."""

    hashes_per_node: int = 1 << 21
    fan_out: int = 512

    def __post_init__(self):
        if self.hashes_per_node < 1 or self.fan_out < 2:
            raise ValueError(
                "A node needs room for a hash, and a sender at least two nodes."
            )

    def totals(
        self,
        chunks: DataFrame,
        count_fn: Callable[[pa.RecordBatch], HashCounts],
        max_hashes: int,
    ) -> DataFrame:
        """Apply `count_fn` to each row of `chunks` and return responses with the global totals.

        A response's `sender` is the row's `chunk`. `max_hashes` is an upper bound on the combined
        number of hashes from all rows. Use `read_totals` to decode a chunk's responses.
        """
        target_nodes = max(core_count(chunks), max_hashes // self.hashes_per_node, 2)
        num_levels = math.ceil(math.log(target_nodes, self.fan_out))
        fan_out = min(math.ceil(target_nodes ** (1 / num_levels)), self.fan_out)
        num_nodes = fan_out**num_levels

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                sender = row["chunk"].to_numpy()
                group = int(mix_hashes(sender.view(np.uint64))[0]) % (
                    num_nodes // fan_out
                )
                yield _build_requests(int(sender[0]), count_fn(row), group, fan_out)

        return _compute_responses(
            map_batches(chunks, emit_requests, _REQUEST_SCHEMA),
            fan_out,
            fan_out,
            num_nodes,
        )


def read_totals(responses: pa.Table) -> np.ndarray:
    """Decode one sender's responses into a matrix of totals with the same shape as its counts."""
    return np.hstack(_decompress_rows(responses.sort_by("node")["totals"]))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes ^ hashes >> 31


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _build_requests(
    sender: int, hash_counts: HashCounts, group: int, num_ranges: int
) -> pa.RecordBatch:
    """Range-partition `hash_counts` into requests for the `num_ranges` nodes serving `group`."""
    hashes, counts = hash_counts
    range_ids = ((hashes >> 32) * num_ranges >> 32).astype(np.int32)
    bounds = find_run_boundaries(range_ids)
    parts = [slice(*endpoints) for endpoints in pairwise(bounds)]
    return pa.record_batch(
        {
            "sender": [sender] * len(parts),
            "node": group * num_ranges + range_ids[bounds[:-1]],
            "hashes": [
                _compress_integers(np.diff(hashes[part], prepend=np.uint64(0)))
                for part in parts
            ],
            "counts": [
                list(map(_compress_integers, counts[:, part])) for part in parts
            ],
        }
    )


def _compute_responses(
    requests_df: DataFrame, num_ranges: int, fan_out: int, num_nodes: int
) -> DataFrame:
    """Return one response per request at the aggregation level with `num_ranges` hash ranges."""

    def aggregate_requests(requests: pa.Table) -> pa.Table:
        (_, sums), request_indices = _merge_request_counts(requests)
        return _build_response_table(requests, sums, request_indices)

    if num_ranges == num_nodes:
        partitioned_df = requests_df.repartitionById(num_nodes, "node")
        return partitioned_df.groupBy("node").applyInArrow(
            aggregate_requests, _RESPONSE_SCHEMA
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        node = requests["node"][0].as_py()
        return pa.table(
            _build_requests(
                node,
                _merge_request_counts(requests)[0],
                node // num_ranges // fan_out,
                num_ranges * fan_out,
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_response_table(
            requests, read_totals(responses), _merge_request_counts(requests)[1]
        )

    by_node = requests_df.repartition(num_nodes, "node").groupBy("node")
    next_level_df = _compute_responses(
        by_node.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        num_ranges * fan_out,
        fan_out,
        num_nodes,
    )
    responses_df = next_level_df.selectExpr("int(sender) AS sender", "node", "totals")
    by_sender = responses_df.repartition(num_nodes, "sender").groupBy("sender")
    return by_node.cogroup(by_sender).applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def _merge_request_counts(requests: pa.Table) -> tuple[HashCounts, list[np.ndarray]]:
    """Sum one node's requests by hash. Returns the result and each request's indices into it."""
    hashes = [
        _decompress_integers(deltas).view(np.uint64).cumsum()
        for deltas in requests["hashes"].to_pylist()
    ]
    unique_hashes, inverse = np.unique_inverse(np.concatenate(hashes))
    sums = [
        np.bincount(inverse, counts)
        for counts in np.hstack(_decompress_rows(requests["counts"]))
    ]
    ends = np.cumsum(list(map(len, hashes)))
    return (unique_hashes, np.array(sums, np.int64)), np.split(inverse, ends[:-1])


def _build_response_table(
    requests: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray]
) -> pa.Table:
    packed = [
        list(map(_compress_integers, totals[:, indices])) for indices in request_indices
    ]
    return requests.select(["sender", "node"]).append_column("totals", [packed])


def _compress_integers(numbers: np.ndarray) -> bytes:
    """Compress counts or delta-encoded hashes by byte plane, skipping unused high-order planes."""
    width = int(numbers.max()).bit_length() // 8 + 1
    planes = (
        np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([len(planes)]), *blocks, stream.flush()])


def _decompress_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<i8").ravel()


def _decompress_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.array(list(map(_decompress_integers, rows))) for rows in column.to_pylist()
    ]
