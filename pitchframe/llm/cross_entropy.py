"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained, one on a target sample and one on the whole corpus. They share the
same vocabulary, order, smoothing and effective size, so differences in per-token loss reflect only
differences between the two datasets.

The vocabulary and counts stay distributed. Documents are grouped into chunks, and each chunk gets
the global counts of its distinct words, and later of its n-grams, from a `CountExchange`. Even the
most frequent n-gram therefore costs one entry per chunk, and per-token rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from pitchframe.llm.count_exchange import (
    CountExchange,
    HashCounts,
    read_totals,
    find_run_boundaries,
    mix_hashes,
)
from pitchframe.llm.tasks import (
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    pack_ids,
    slices_by_size,
    rebatch_by_text_size,
    get_text_buffers,
    unpack_ids,
)
from pitchframe.operators.joins import force_shuffle_join
from pitchframe.runtime import materialize

# No real token can match these special tokens, because punctuation is tokenized separately.
_BOUNDARY, _UNKNOWN = (
    np.uint64(xxhash.xxh3_64_intdigest(token)) for token in (b"<end>", b"<unk>")
)
_MAX_ORDER = 3
_CHUNK_BYTES = 10 << 20
_TOKENS_PER_BATCH = 1 << 18

# Hash bits beyond those needed to index the n-grams. Gives a collision rate of one in 60 million.
_SPARE_HASH_BITS = 26

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_IS_WHITESPACE_BYTE = np.array([bytes([byte]).isspace() for byte in range(256)])

_CHUNK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, digests binary, words binary, word_counts binary,"
    " stream binary, size long"
)
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_bits double, background_bits double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    *,
    order: int = 2,
    smoothing: float = 1000.0,
    min_count: int = 2,
    exchange: CountExchange = CountExchange(),
) -> DataFrame:
    """Score every row of `docs` (doc_id, text) by its similarity to the texts in `target`.

    Returns doc_id, n_tokens, the bits per token under each model, and `score`, which is
    target_bits - background_bits. Lower scores are more similar to the target.

    Tokens are lower-cased words, single ASCII punctuation marks, and one end token per text. The
    vocabulary has no size limit and includes every token with at least `min_count` occurrences in
    the target or in the corpus; all others map to one unknown token. Texts, words and n-grams are
    identified by hashes of up to 64 bits. Each order is interpolated with the next lower one using
    a Dirichlet prior of weight `smoothing`. Every n-gram in both tables is counted, and the larger
    table's counts are scaled to the size of the smaller.

    Scoring is leave-one-out, so the target may be a subset of the corpus: the background model
    excludes the row being scored, and the target model excludes every text identical to it.

    Texts are never truncated. A null or empty text consists of only its end token. Duplicate rows
    are counted and scored separately, null ids are treated like any other id, and other columns are
    ignored. An empty corpus returns no rows, and an empty target gives every row a score of 0.
    """
    if not 1 <= order <= _MAX_ORDER or smoothing <= 0:
        raise ValueError(f"Needs 1 <= order <= {_MAX_ORDER} and smoothing > 0.")
    target = select_id_and_text(target.select(lit(None).alias("doc_id"), "text"))
    # Target chunks get negative ids.
    chunk_id = monotonically_increasing_id()
    target_chunks = _build_chunks(target, order).withColumn("chunk", -1 - chunk_id)
    corpus_chunks = _build_chunks(select_id_and_text(docs), order).withColumn(
        "chunk", chunk_id
    )
    chunks = materialize(target_chunks.union(corpus_chunks))
    size_exprs = (
        f"coalesce(sum(size) FILTER (WHERE chunk {op} 0), 0)" for op in ("<", ">=")
    )
    num_partitions, *sizes = chunks.selectExpr(
        "greatest(count(*), 1)", *size_exprs
    ).first()

    def group_by_sender(responses: DataFrame) -> GroupedData:
        return responses.repartition(num_partitions, "sender").groupBy("sender")

    def build_mask(responses: pa.Table) -> pa.Table:
        return _build_vocabulary_mask(responses, min_count)

    words = chunks.select("chunk", "words", "word_counts")
    word_totals = group_by_sender(
        exchange.totals(words, partial(_count_words, min_count), sum(sizes))
    )
    vocab_masks = materialize(
        word_totals.applyInArrow(build_mask, "chunk long, known binary, part double")
    )
    models = _ModelParams(
        order,
        smoothing,
        sizes,
        round(vocab_masks.agg(F.sum("part")).first()[0] or 0) + 1,
    )

    # Counting and scoring reuse the same shuffle of the chunks.
    texts = chunks.drop("word_counts").repartition(num_partitions, "chunk")
    texts = texts.join(
        force_shuffle_join(vocab_masks.repartition(num_partitions, "chunk")), "chunk"
    )
    totals = exchange.totals(texts, models.tally, order * sum(sizes)).where(
        "sender >= 0"
    )
    cogrouped = texts.groupBy("chunk").cogroup(group_by_sender(totals))
    return cogrouped.applyInArrow(
        lambda chunk, responses: models.score(chunk, responses), _SCORE_SCHEMA
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens in order, and the token count of each text."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    non_space = ~_IS_WHITESPACE_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    is_token_start = non_space & ~continues_word[:-1]
    bounds = np.flatnonzero(np.append(is_token_start[non_space], True))
    tokens = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[non_space])
    )
    return tokens, np.diff(np.searchsorted(np.flatnonzero(is_token_start), offsets))


def _padding_length(order: int) -> int:
    """Return the number of boundary tokens after each text, used as end token and initial context."""
    return max(order - 1, 1)


def _hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def _build_chunks(docs: DataFrame, order: int) -> DataFrame:
    """Tokenize and dictionary-encode `docs` into one row per chunk of whole documents.

    `words` holds the hashes of the chunk's distinct tokens, and `stream` holds each token's index
    into `words`. `digests` holds a hash of each full text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            sub_batches = rebatch_by_text_size([chunk], 1 << 20)
            tokens, lengths = zip(*(_tokenize(batch["text"]) for batch in sub_batches))
            tokens = pa.concat_arrays(tokens).dictionary_encode()
            lengths = np.concatenate(lengths)
            words = np.insert(_hash_values(tokens.dictionary), 0, _BOUNDARY)
            pad_positions = np.cumsum(lengths).repeat(_padding_length(order))
            stream = np.insert(tokens.indices.to_numpy() + 1, pad_positions, 0)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "lengths": [lengths],
                    "digests": [mix_hashes(_hash_values(chunk["text"])).tobytes()],
                    "words": [words.tobytes()],
                    "word_counts": [pack_ids(np.bincount(stream))],
                    "stream": [pack_ids(stream)],
                    "size": [len(stream)],
                }
            )

    return map_batches(docs, encode, _CHUNK_SCHEMA)


def _read_hashes(chunk: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(chunk[column][0].as_py(), np.uint64)


def _split_counts_by_model(
    chunk: pa.Table | pa.RecordBatch, counts: np.ndarray
) -> np.ndarray:
    """Return a chunk's contribution to the target counts (row 0) and background counts (row 1)."""
    model_counts = np.zeros((2, len(counts)), np.int64)
    model_counts[int(chunk["chunk"][0].as_py() >= 0)] = counts
    return model_counts


def _count_words(min_count: int, chunk: pa.RecordBatch) -> HashCounts:
    """Count words per model, with a chunk count of 1 each. The end token always meets `min_count`."""
    words, inverse = np.unique_inverse(_read_hashes(chunk, "words"))
    counts = np.bincount(inverse, unpack_ids(chunk["word_counts"][0].as_py()))
    counts[words == _BOUNDARY] += min_count
    return words, np.vstack(
        [_split_counts_by_model(chunk, counts), np.ones(len(words), np.int64)]
    )


def _build_vocabulary_mask(responses: pa.Table, min_count: int) -> pa.Table:
    """Build a bitmask, in hash order, marking which of a chunk's words are in the vocabulary.

    Each vocabulary word is weighted by 1 / its chunk count, so `part` sums to the vocabulary size.
    """
    target_counts, corpus_counts, chunk_counts = read_totals(responses)
    in_vocab = np.maximum(target_counts, corpus_counts) >= min_count
    bitmask = np.packbits(in_vocab).tobytes()
    vocab_share = (1 / chunk_counts[in_vocab]).sum()
    return pa.table(
        {"chunk": responses["sender"][:1], "known": [bitmask], "part": [vocab_share]}
    )


@dataclass(frozen=True)
class _TokenBatch:
    """A batch of whole texts from a chunk. Each wraps around: its end tokens are its initial context.

    Per token, `owners` holds the text index, `previous` the index of the preceding token, and
    `grams` the hash of the n-gram of each order ending there. Because of the wraparound, an
    n-gram's count equals its count as a context.
    """

    texts: slice
    owners: np.ndarray
    previous: np.ndarray
    is_scored: np.ndarray
    grams: list[np.ndarray]


@dataclass(frozen=True)
class _ModelParams:
    """Shared parameters and summary statistics of the two models. `sizes` are their token counts."""

    order: int
    smoothing: float
    sizes: list[int]
    outcomes: int

    def tally(self, chunk: pa.Table | pa.RecordBatch) -> HashCounts:
        """Count a chunk's n-grams of all orders and its full-text digests."""
        ngrams = (
            ngram_hashes
            for batch in self._stretches(chunk)
            for ngram_hashes in batch.grams
        )
        hashes = np.concatenate([self._digests(chunk), *ngrams])
        hashes.sort()
        bounds = find_run_boundaries(hashes)
        return hashes[bounds[:-1]], _split_counts_by_model(chunk, np.diff(bounds))

    def score(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the texts in a chunk. Target chunks receive no responses and return no rows."""
        n_tokens = chunk["lengths"][0].values.to_numpy() + 1
        bits = np.zeros((2, len(n_tokens)))
        if len(responses):
            hashes = self.tally(chunk)[0]
            totals = read_totals(responses)
            target_copies = totals[0, np.searchsorted(hashes, self._digests(chunk))]
            held_out = np.stack([target_copies, np.ones_like(target_copies)])
            for batch in self._stretches(chunk):
                bits[:, batch.texts] = self._bits(
                    batch, hashes, totals, held_out[:, batch.texts]
                )
        target, background = bits / n_tokens
        columns = (
            chunk["doc_ids"][0].values,
            n_tokens,
            target,
            background,
            target - background,
        )
        scored = pa.table(
            list(columns), [field.split()[0] for field in _SCORE_SCHEMA.split(",")]
        )
        return scored if len(responses) else scored[:0]

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        """Zero the low hash bits that a corpus of this size does not need."""
        required_bits = (self.order * sum(self.sizes)).bit_length() + _SPARE_HASH_BITS
        unused_bits = max(64 - required_bits, 0)
        return hashes >> unused_bits << unused_bits

    def _digests(self, chunk: pa.Table | pa.RecordBatch) -> np.ndarray:
        return self._shortened(_read_hashes(chunk, "digests"))

    def _stretches(self, chunk: pa.Table | pa.RecordBatch) -> Iterator[_TokenBatch]:
        words = _read_hashes(chunk, "words")
        stream = unpack_ids(chunk["stream"][0].as_py())
        in_vocab = np.unpackbits(
            np.frombuffer(chunk["known"][0].as_py(), np.uint8), count=len(words)
        )
        words = np.where(in_vocab[np.unique_inverse(words)[1]], words, _UNKNOWN)
        lengths = chunk["lengths"][0].values.to_numpy()
        offsets = sizes_to_offsets(lengths + _padding_length(self.order))
        for text_slice in slices_by_size(offsets, _TOKENS_PER_BATCH):
            bounds = (
                offsets[text_slice.start : text_slice.stop + 1]
                - offsets[text_slice.start]
            )
            text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            prev_idx = np.arange(-1, len(text_idx) - 1)
            is_scored = prev_idx - bounds[text_idx] < lengths[text_slice][text_idx]
            prev_idx[bounds[:-1]] = bounds[1:] - 1
            ngrams = [
                words[stream[offsets[text_slice.start] : offsets[text_slice.stop]]]
            ]
            while len(ngrams) < self.order:
                ngrams.append(mix_hashes(ngrams[-1][prev_idx]) + ngrams[0])
            yield _TokenBatch(
                text_slice,
                text_idx,
                prev_idx,
                is_scored,
                list(map(self._shortened, ngrams)),
            )

    def _bits(
        self,
        batch: _TokenBatch,
        hashes: np.ndarray,
        totals: np.ndarray,
        held_out: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each text's loss in bits per model, with `held_out` copies removed from the counts."""
        text_idx = batch.owners
        sizes = np.array(self.sizes)[:, None]
        copies = held_out[:, text_idx]
        scale = sizes.min() / np.maximum(sizes, 1)
        context_counts, prob = (
            sizes - copies * np.bincount(text_idx)[text_idx],
            1 / self.outcomes,
        )
        for ngrams in batch.grams:
            distinct, codes = np.unique_inverse(ngrams)
            _, pair_idx, own_counts = np.unique(
                text_idx << 32 | codes, return_inverse=True, return_counts=True
            )
            counts = (
                totals[:, np.searchsorted(hashes, distinct)][:, codes]
                - copies * own_counts[pair_idx]
            )
            prob = (counts * scale + self.smoothing * prob) / (
                context_counts * scale + self.smoothing
            )
            context_counts = counts[:, batch.previous]
        return [
            np.bincount(text_idx, loss) for loss in -np.log2(prob) * batch.is_scored
        ]
