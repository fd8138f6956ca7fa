"""SentencePiece encoding and decoding for DataFrames using streaming Viterbi.

The sentencepiece library is used only for the vocabulary and text normalization. Segmentation is
done by `viterbi` and matches the library's output for both BPE and unigram models.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from pitchframe.llm.segments import ID_LIST_TYPE, SegmentCache
from pitchframe.llm.tasks import (
    SLICE_BYTES,
    to_list_array,
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    slices_by_size,
    rebatch_by_text_size,
    get_text_buffers,
)
from pitchframe.llm.viterbi import Lattice

# Model file format constants: the whitespace marker, the unknown piece's surface form, and the
# protobuf field numbers and enum values used in this module.
_SPACE, _UNKNOWN_TEXT = "▁", " ⁇ "
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6


def encode_pieces(
    docs: DataFrame, model_path: str, *, verify: bool = False
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text) into (doc_id, ids, n_pieces) without a shuffle.

    `model_path` is read on the driver and the model is broadcast to the executors. `verify` adds a
    `round_trip` column indicating whether the ids decode to the original text. This holds unless
    the text is changed by normalization, has an out-of-vocabulary character, or contains the
    whitespace marker U+2581.

    Null or empty text produces no ids, and texts are never truncated. Duplicate rows and rows with
    a null doc_id are encoded normally. Other columns are ignored. Empty input returns no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        SentencePieceModel(Path(model_path).read_bytes())
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids = model.value.encode(batch["text"])
            result = {"doc_id": batch["doc_id"], "ids": ids}
            result["n_pieces"] = ids.value_lengths().cast(pa.int64())
            if verify:
                result["round_trip"] = pc.equal(model.value.decode(ids), batch["text"])
            yield pa.record_batch(result)

    schema = (
        "doc_id long, ids array<int>, n_pieces long" + ", round_trip boolean" * verify
    )
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of `encoded` (doc_id, ids) into (doc_id, text).

    A null or empty list decodes to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(
        SentencePieceModel(Path(model_path).read_bytes())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = sizes_to_offsets(batch["ids"].value_lengths().to_numpy())
            for row_slice in slices_by_size(offsets, SLICE_BYTES // 4):
                texts = model.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    input_df = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(input_df, decode_batches, "doc_id long, text string")


class SentencePieceModel:
    """A serialized SentencePiece model with lookup tables built lazily on each worker."""

    def __init__(self, content: bytes):
        fields = list(_fields(content))
        specs = {number: dict(_fields(value)) for number, value in dict(fields).items()}
        self._content = content
        self._kind = specs.get(_TRAINER, {}).get(_MODEL_TYPE, _UNIGRAM)
        self._dummy_prefix = bool(
            specs.get(_NORMALIZER, {}).get(_ADD_DUMMY_PREFIX, True)
        )
        self._types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for number, value in fields
            if number == _PIECES
        ]
        if self._kind not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            self._types
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalize = self._processor.normalize
        normalized = [
            normalize(text).replace(_SPACE, " ").encode() for text in texts.to_pylist()
        ]
        data, offsets = get_text_buffers(pa.array(normalized, pa.large_binary()))
        split_mask = self._never_spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        ids, offsets = self._cache.encode(data, offsets, split_mask)
        if not self._byte_ids:
            ids, offsets = _collapse_repeated_id(ids, offsets, self._processor.unk_id())
        return to_list_array(ids, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = self._processor.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._types)), flat_ids, unk_id
        )
        data, offsets = get_text_buffers(self._surfaces.take(flat_ids))
        text_offsets = offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        prefix = b" " * self._dummy_prefix
        texts = (data[start:end].tobytes() for start, end in pairwise(text_offsets))
        return pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in texts],
            pa.string(),
        )

    @cached_property
    def lattice(self) -> Lattice:
        """The segmentation lattice. Expects normalized text with plain spaces."""
        byte_ids = self._byte_ids
        unk_ids = (self._processor.unk_id(),)

        def encode_fallback(character: str) -> tuple[int, ...]:
            char_bytes = character.replace(" ", _SPACE).encode()
            return tuple(byte_ids[byte] for byte in char_bytes) if byte_ids else unk_ids

        return Lattice(self._vocabulary, encode_fallback, merges=self._kind == _BPE)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _pieces_of_type(self, target_type: int) -> dict[int, str]:
        ids = (
            id_
            for id_, piece_type in enumerate(self._types)
            if piece_type == target_type
        )
        return {id_: self._processor.id_to_piece(id_) for id_ in ids}

    @cached_property
    def _vocabulary(self) -> dict[str, tuple[int, float]]:
        return {
            piece.replace(_SPACE, " "): (id_, self._processor.get_score(id_))
            for id_, piece in self._pieces_of_type(_NORMAL).items()
        }

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            int(piece[1:-1], 16): id_
            for id_, piece in self._pieces_of_type(_BYTE).items()
        }

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = {id_: text.encode() for text, (id_, _) in self._vocabulary.items()}
        surfaces |= {id_: bytes([byte]) for byte, id_ in self._byte_ids.items()}
        surfaces[self._processor.unk_id()] = _UNKNOWN_TEXT.encode()
        return pa.array(
            [surfaces.get(id_, b"") for id_ in range(len(self._types))], pa.binary()
        )

    @cached_property
    def _never_spanned(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece. All lattice paths converge between them."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for text in self._vocabulary:
            for pair in pairwise(text.encode()):
                can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _cache(self) -> SegmentCache:
        lattice = self.lattice

        def encode_segments(segments: pa.Array) -> pa.Array:
            return pa.array(
                [list(lattice.encode(text)) for text in segments.to_pylist()],
                ID_LIST_TYPE,
            )

        return SegmentCache(encode_segments)


def _collapse_repeated_id(
    ids: np.ndarray, offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of `token_id` within each text into one."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != token_id) | (ids[:-1] != token_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask[:-1])[offsets]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, to read settings the library does not expose."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, message[pos : pos + size]
            pos += size
