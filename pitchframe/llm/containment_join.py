"""Exact containment join between text blocks and templates, based on PPJoin (Xiao et al., 2008).

Token ids follow a global order, rarest first, and every set is sorted in that order. If a block
must share `needed` tokens with a template, then

- the two share a token outside the last `needed - 1` tokens of each (prefix filter),
- the block has at least `needed` tokens (length filter), and
- both have enough tokens left after their last shared prefix token (positional filter).

Each block probes all templates with a single prefix, sized for the smallest `needed`. Only pairs
that pass all three filters are fully verified, and the filters produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np

from pitchframe.llm.tasks import sizes_to_offsets
from pitchframe.llm.words import TokenizedWords

_TOKEN_BITS = 24


class TokenSets:
    """Token sets stored in one flat array, sorted by set id and then by token."""

    def __init__(self, set_ids: np.ndarray, tokens: np.ndarray, count: int):
        members = np.sort(set_ids.astype(np.int64) << _TOKEN_BITS | tokens)
        self._members = members[np.diff(members, prepend=-1) > 0]
        self.owners, self.tokens = np.divmod(self._members, 1 << _TOKEN_BITS)
        self.sizes = np.bincount(self.owners, minlength=count)
        self._starts = sizes_to_offsets(self.sizes)
        self.tokens_after = (
            self._starts[self.owners + 1] - 1 - np.arange(len(self.owners))
        )

    @classmethod
    def of(cls, sets: Sequence[Collection[int]]) -> TokenSets:
        """Build an instance from a small sequence of token collections."""
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        return cls(
            set_ids,
            np.array([token for tokens in sets for token in tokens], int),
            len(sets),
        )

    def overlaps(
        self, set_ids: np.ndarray, other: TokenSets, other_ids: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size of each set `set_ids[i]` with `other_ids[i]` in `other`."""
        pair_ids, positions = expand_ranges(
            other._starts[other_ids], other.sizes[other_ids]
        )
        keys = set_ids[pair_ids] << _TOKEN_BITS | other.tokens[positions]
        is_match = (
            self._members.take(np.searchsorted(self._members, keys), mode="clip")
            == keys
        )
        return np.bincount(pair_ids[is_match], minlength=len(set_ids))


class Blocks(TokenSets):
    """Sliding windows of 2 * `stride` words with step `stride`, truncated at the end of each text.

    Every span of `stride` words is therefore contained in a block. `tokens` holds each word's token
    id, or -1 if no template contains the word. Such words cannot add to an overlap and are omitted.
    """

    def __init__(self, words: TokenizedWords, tokens: np.ndarray, stride: int):
        blocks_per_text = np.maximum((words.counts - 1) // stride, 1)
        self.texts, block_indices = expand_ranges(
            np.zeros_like(blocks_per_text), blocks_per_text
        )
        self.first_words = words.offsets[self.texts] + block_indices * stride
        self.end_words = np.minimum(
            self.first_words + 2 * stride, words.offsets[self.texts + 1]
        )
        in_vocab_indices = np.flatnonzero(tokens >= 0)
        starts, ends = np.searchsorted(
            in_vocab_indices, [self.first_words, self.end_words]
        )
        set_ids, positions = expand_ranges(starts, ends - starts)
        super().__init__(set_ids, tokens[in_vocab_indices[positions]], len(self.texts))


class PrefixIndex:
    """An inverted index over the prefixes of `templates`, given each template's `min_overlap`."""

    def __init__(self, templates: TokenSets, min_overlap: np.ndarray):
        self.templates = templates
        self.needed = min_overlap
        in_prefix = np.flatnonzero(
            templates.tokens_after >= min_overlap[templates.owners] - 1
        )
        self._postings = in_prefix[
            np.argsort(templates.tokens[in_prefix], kind="stable")
        ]
        self._posted_tokens = templates.tokens[self._postings]

    def join(self, blocks: TokenSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block id, template id and containment of each pair that meets its threshold.

        Containment is the fraction of the template's tokens that occur in the block.
        """
        block, template = self.candidates(blocks)
        overlap = blocks.overlaps(block, self.templates, template)
        mask = overlap >= self.needed[template]
        return (
            block[mask],
            template[mask],
            overlap[mask] / self.templates.sizes[template[mask]],
        )

    def candidates(self, blocks: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass all three filters, sorted by block and then by template."""
        prefixes = np.flatnonzero(blocks.tokens_after >= self.needed.min() - 1)
        probe_tokens = blocks.tokens[prefixes]
        starts, ends = np.searchsorted(
            self._posted_tokens, [probe_tokens, probe_tokens + 1]
        )
        probe_indices, posting_indices = expand_ranges(starts, ends - starts)
        probes = prefixes[probe_indices]
        postings = self._postings[posting_indices]
        block = blocks.owners[probes]
        template = self.templates.owners[postings]
        hits = np.flatnonzero(blocks.sizes[block] >= self.needed[template])[::-1]

        pair_keys = block[hits] * len(self.needed) + template[hits]
        _, last_idx, prefix_overlap = np.unique(
            pair_keys, return_index=True, return_counts=True
        )
        last = hits[last_idx]
        remaining = (
            blocks.tokens_after[probes[last]],
            self.templates.tokens_after[postings[last]],
        )
        is_candidate = (
            prefix_overlap + np.minimum(*remaining) >= self.needed[template[last]]
        )
        return block[last[is_candidate]], template[last[is_candidate]]


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )
