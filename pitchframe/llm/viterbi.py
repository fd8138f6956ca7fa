"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

A path's score is the sum of its gains: the score of each piece given the previous piece.

- In a unigram model, the gain is the piece's log probability, regardless of the previous piece.
- In a BPE model, scores are merge ranks, so their sum is meaningless. However, a segmentation
  matches the BPE output if and only if BPE leaves every pair of adjacent pieces unchanged. The
  gain is therefore 0 for such a stable pair, and negative infinity otherwise.

In both cases, the best path is the segmentation that the model defines.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_GAINS = 1_000_000


class _Piece(dict):
    """A lattice edge that caches its gains, keyed by the text of the previous piece."""

    __slots__ = ("text", "size", "ids", "lattice")

    def __init__(self, text: str, ids: Sequence[int], lattice: Lattice):
        self.text = text
        self.size = len(text)
        self.ids = ids
        self.lattice = lattice

    def __missing__(self, before: str) -> float:
        gain = self[before] = self.lattice.gain(before, self.text)
        return gain


class _State(dict):
    """An automaton state: the longest suffix of the input so far that is a prefix of a piece.

    Maps each character to the next state, and lists the pieces that end here, longest first.
    """

    __slots__ = ("tail", "pieces", "lattice")

    def __init__(self, tail: str, pieces: Sequence[_Piece], lattice: Lattice):
        self.tail = tail
        self.pieces = pieces
        self.lattice = lattice

    def __missing__(self, character: str) -> _State:
        state = self[character] = self.lattice.state(self.tail + character)
        return state


class Lattice:
    """Segments text using a vocabulary that maps piece -> (id, score).

    `encode_unknown` returns the ids of an out-of-vocabulary character. Set `merges` for BPE models.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, tuple[int, float]],
        encode_unknown: Callable[[str], Sequence[int]],
        merges: bool,
    ):
        self._scores = {text: score for text, (_, score) in vocabulary.items()}
        self._unknown = encode_unknown
        self._merges = merges
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._prefixes = {
            text[: end + 1] for text in vocabulary for end in range(len(text))
        }
        self._pieces = {
            text: _Piece(text, (id_,), self) for text, (id_, _) in vocabulary.items()
        }
        self._states: dict[str, _State] = {}
        self._remembered = 0
        self._origin, self._start = _Piece("", (), self), self.state("")
        self.longest = max(map(len, vocabulary), default=1)

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the best path incrementally while consuming `characters`.

        For each boundary since the last commit, a sliding window holds the best path's score and
        its last piece, which serves as the backpointer. Only paths to the last `longest` boundaries
        can be extended, so their common prefix is final.
        """
        state = self._start
        scores = [0.0]
        backpointers = [self._origin]
        # In a BPE model only one path to each boundary has a finite score, so stop at the first.
        max_score = 0.0 if self._merges else math.inf
        min_score = -math.inf
        chars_until_flush = self.longest
        for character in characters:
            state = state[character]
            best_score = min_score
            for piece in state.pieces:
                score = scores[-piece.size] + piece[backpointers[-piece.size].text]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if score == max_score:
                        break
            scores.append(best_score)
            backpointers.append(best_piece)
            chars_until_flush -= 1
            if not chars_until_flush:
                boundary = _find_convergence_point(backpointers, len(state.tail))
                yield from _backtrack_ids(boundary, backpointers)
                del scores[:boundary], backpointers[:boundary]
                chars_until_flush = max(
                    self.longest + 1 - len(backpointers),
                    len(backpointers) // self.longest,
                    1,
                )
        yield from _backtrack_ids(len(backpointers) - 1, backpointers)

    def state(self, text: str) -> _State:
        """Return the automaton state after reading `text`."""
        self._make_room()
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        if text not in self._states:
            if text and text[-1] not in self._pieces:
                self._pieces[text[-1]] = _Piece(text[-1], self._unknown(text[-1]), self)
            suffixes = (text[start:] for start in range(len(text)))
            matching_pieces = tuple(
                self._pieces[suffix] for suffix in suffixes if suffix in self._pieces
            )
            self._states[text] = _State(text, matching_pieces, self)
        return self._states[text]

    def gain(self, before: str, piece: str) -> float:
        """Return the score of `piece` given the previous piece `before` (empty at the start)."""
        self._make_room()
        if not self._merges:
            return self._scores.get(piece, self._unknown_score)
        is_stable = self._merged(before + piece) == (
            [before, piece] if before else [piece]
        )
        return 0.0 if is_stable else -math.inf

    def _make_room(self) -> None:
        """Periodically clear the gain and transition caches to bound memory use on varied text."""
        self._remembered += 1
        if self._remembered % _MAX_CACHED_GAINS == 0:
            for cache in (*self._pieces.values(), *self._states.values()):
                cache.clear()

    def _merged(self, text: str) -> list[str]:
        """Apply BPE to the text of two pieces, merging the best pair first (leftmost on ties)."""
        symbols = list(text)
        get_score = self._scores.get
        no_merge = -math.inf
        ranks = [get_score(left + right, no_merge) for left, right in pairwise(symbols)]
        while ranks and (best_rank := max(ranks)) > no_merge:
            index = ranks.index(best_rank)
            symbols[index] += symbols.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], no_merge
                )
            if index < len(ranks):
                ranks[index] = get_score(symbols[index] + symbols[index + 1], no_merge)
        return symbols


def _find_convergence_point(backpointers: Sequence[_Piece], suffix_length: int) -> int:
    """Return the latest boundary shared by all paths that can still be extended."""
    survivors = set(range(len(backpointers) - 1 - suffix_length, len(backpointers)))
    while len(survivors) > 1:
        latest = max(survivors)
        survivors.remove(latest)
        survivors.add(latest - backpointers[latest].size)
    return survivors.pop()


def _backtrack_ids(boundary: int, backpointers: Sequence[_Piece]) -> list[int]:
    ids = []
    while boundary:
        piece = backpointers[boundary]
        ids += piece.ids[::-1]
        boundary -= piece.size
    ids.reverse()
    return ids
