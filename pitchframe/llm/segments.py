"""Segment-level tokenization: split text at boundaries no token spans and encode each segment once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchframe.llm.tasks import sizes_to_offsets

ID_LIST_TYPE = pa.list_(pa.int32())

_SEGMENTS_PER_CALL = 10_000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


class SegmentCache:
    """Per-worker cache of token ids for the most frequently used segments.

    A few frequent words make up most of a corpus. They are looked up in bulk, and only cache misses
    are passed to `encode_fn`. The cache contents affect performance but never the resulting ids.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], capacity: int = 1_200_000
    ):
        self._encode = encode_fn
        self._capacity = capacity
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts in `data` and return the flattened token ids and per-text offsets.

        `split_mask[i]` is true if no token can span bytes `i` and `i + 1`.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        slots = self._slots(segments.dictionary)
        ids = self._ids.take(slots).take(segments.indices)
        self._uses[slots] += 1
        self._evict()
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _slots(self, unique_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and inserting any cache misses."""
        positions = (
            pc.index_in(self._segments, value_set=unique_segments)
            .fill_null(-1)
            .to_numpy()
        )
        hit_slots = np.flatnonzero(positions >= 0)
        slots = np.full(len(unique_segments), -1)
        slots[positions[hit_slots]] = hit_slots
        misses = unique_segments.filter(slots < 0)
        slots[slots < 0] = len(self._segments) + np.arange(len(misses))
        encoded = [
            self._encode(misses[start : start + _SEGMENTS_PER_CALL]).cast(
                self._ids.type
            )
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        ]
        self._segments = pa.concat_arrays([self._segments, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int64)])
        return slots

    def _evict(self) -> None:
        """When full, evict the least used entries down to half capacity, weighted by length."""
        if max(len(self._segments), self._segments.nbytes // 32) <= self._capacity:
            return
        weights = 1 + pc.binary_length(self._segments).to_numpy() // 24
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = by_frequency[np.cumsum(weights[by_frequency]) <= self._capacity // 2]
        self._segments, self._ids = self._segments.take(retained), self._ids.take(
            retained
        )
        self._uses = self._uses[retained] // 2
