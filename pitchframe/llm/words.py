"""Vectorized word tokenization for operators that only need the words of each text."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from pitchframe.llm.tasks import get_text_buffers

# Maps word bytes to their case-folded value and delimiter bytes to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


class TokenizedWords:
    """Splits texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z.

    `spellings` holds the words of all texts in order. The words of text i start at `offsets[i]`.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._text_starts = get_text_buffers(texts)
        case_folded = _CASE_FOLD_TABLE[self._data]
        in_word = case_folded > 0
        prev_in_word = np.append(False, in_word)
        prev_in_word[self._text_starts] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        self._starts = np.flatnonzero(is_word_start)
        self._bounds = np.flatnonzero(np.append(is_word_start[in_word], True))
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(case_folded[in_word])]
        self.spellings = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), buffers
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of words `first` to `last` in their text."""
        continuation_bytes = np.flatnonzero(self._data >> 6 == 0b10)
        end = self._starts[last] + self._bounds[last + 1] - self._bounds[last]
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_bytes, byte_offset)
            for byte_offset in (
                self._text_starts[self.owners[first]],
                self._starts[first],
                end,
            )
        )
        return start - text_start, end - text_start


def words_of(text: str) -> list[bytes]:
    """Tokenize a single text into words."""
    return TokenizedWords(pa.array([text])).spellings.to_pylist()
