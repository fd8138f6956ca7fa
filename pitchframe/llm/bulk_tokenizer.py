"""A caching wrapper around the tokenizers library that encodes each frequent word only once."""

from __future__ import annotations

import os
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from pitchframe.llm.segments import ID_LIST_TYPE, SegmentCache
from pitchframe.llm.tasks import to_list_array, sizes_to_offsets, get_text_buffers

_WORDS_PER_LINE = 64


class BulkTokenizer:
    """Produces the same ids as the tokenizer in JSON `definition`, adding no special tokens."""

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = get_text_buffers(texts)
        return self._cache.encode(data, offsets, self._cuts(data, offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark a subset of the byte-level regex's split points that hold in any wider context.

        These fall between a letter and an ASCII non-letter, before the last character of a
        whitespace run, and also after that character if it is a line break. No splits are marked
        for other tokenizers or for texts that contain an added token.
        """
        if not self._splits_like_byte_level:
            return np.zeros(max(len(data) - 1, 0), bool)
        is_letter = _between(data | 0x20, ord("a"), ord("z"))
        is_known_non_space = _between(data, 0x21, 0x7E) | _between(data, 0xC3, 0xE0)
        is_line_break = data[:-1] == ord("\n")
        is_run_end = (is_line_break | (data[:-1] == ord(" "))) & is_known_non_space[1:]
        is_run_end[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_split = (
            is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            | is_run_end & is_line_break
        )
        is_split[:-1] |= is_run_end[1:]
        content = data.tobytes()
        for token in self._tokenizer.get_added_tokens_decoder().values():
            match_pos = content.find(token.content.encode())
            while match_pos >= 0:
                text_idx = np.searchsorted(offsets, match_pos, "right") - 1
                is_split[offsets[text_idx] : offsets[text_idx + 1]] = False
                match_pos = content.find(token.content.encode(), offsets[text_idx + 1])
        return is_split

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A Spark task gets one core, but the library defaults to one thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_like_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    @cached_property
    def _cache(self) -> SegmentCache:
        if not self._splits_like_byte_level:
            return SegmentCache(partial(_encode_each, self._tokenizer))
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return SegmentCache(
            partial(_encode_packed_segments, self._tokenizer, token_bytes)
        )


def _encode_each(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _encode_packed_segments(
    tokenizer: tokenizers.Tokenizer, token_bytes: np.ndarray, segments: pa.Array
) -> pa.Array:
    """Return the token ids of each segment.

    Plain words are concatenated into longer inputs, since the pre-tokenizer splits them again.
    """
    is_word = pc.match_substring_regex(segments, r"\A \pL+\z").to_numpy(
        zero_copy_only=False
    )
    data, offsets = get_text_buffers(segments.filter(is_word))
    line_offsets = np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1])
    lines = [data[start:end].tobytes() for start, end in pairwise(line_offsets)]
    ids = _encode_each(tokenizer, pa.array(lines, pa.string())).flatten().to_numpy()
    token_offsets = sizes_to_offsets(token_bytes[ids])
    if token_offsets[-1] != len(data):
        return _encode_each(tokenizer, segments)
    encoded_words = to_list_array(ids, np.searchsorted(token_offsets, offsets))
    encoded = pa.concat_arrays(
        [_encode_each(tokenizer, segments.filter(~is_word)), encoded_words]
    )
    return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))


def _between(data: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return (data >= lower) & (data <= upper)
