"""Substring deduplication over sliding windows of sentences, as in C4 (Raffel et al., 2020).

Spans are hashed and joined across the corpus, and a sentence is removed if any span covering it
duplicates an earlier one. The join uses only hashes and sentence indices, not the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from pitchframe.llm.tasks import select_id_and_text, map_batches, rebatch_by_text_size
from pitchframe.runtime import materialize_and_release, materialize

# A sentence ends at a newline, a CJK terminator, or terminal punctuation followed by optional
# closing quotes or brackets and then whitespace. Trailing whitespace belongs to the sentence.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*+|["'”’»)\]]*+\s++)"""
)

_DOCUMENT = ["place", "content"]
_SPAN = ["digest", "size"]
_RESULT_SCHEMA = (
    "doc_id long, text string, n_sentences long, n_removed long, removed_chars long,"
    " removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Configuration for which spans of a text are hashed.

    Every window of `sentences` sentences is a span, regardless of length. So is any shorter window
    of `long_words` words that starts or ends at a sentence boundary, which detects passages made of
    a few long sentences. Only complete sentences within a span are removed. Spans shorter than
    `min_chars` are skipped, which helps in corpora where very short sentences repeat by chance.
    """

    sentences: int = 3
    long_words: int = 16
    min_chars: int = 0

    def __post_init__(self):
        if self.sentences < 1 or self.long_words < 1:
            raise ValueError("A span needs at least one sentence and one word.")

    def spans(self, word_counts: Sequence[int]) -> list[tuple[int, int, int, int]]:
        """Return the spans of a text, given the word count of each sentence.

        Each span is a (start, stop) word range followed by the (first, end) range of its complete
        sentences. Together they cover every sentence of any longer window, and every complete
        sentence of a passage of 2 * `long_words` words, even one that starts and ends mid-sentence.
        """
        offsets = [0, *accumulate(word_counts)]
        spans = set(
            zip(offsets, offsets[self.sentences :], count(), count(self.sentences))
        )
        for i, (start, stop) in enumerate(pairwise(offsets)):
            if stop - start >= self.long_words:
                spans.add((start, stop, i, i + 1))
                continue
            bound = start + self.long_words
            if bound <= offsets[min(i + self.sentences, len(word_counts))]:
                spans.add((start, bound, i, bisect_right(offsets, bound) - 1))
            bound = stop - self.long_words
            if bound >= offsets[max(i + 1 - self.sentences, 0)]:
                spans.add((bound, stop, bisect_left(offsets, bound), i + 1))
        return sorted(spans)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove all sentences covered by a duplicate span from `docs` (doc_id, text).

    Returns one row per input row: doc_id, the remaining text, n_sentences, n_removed, removed_chars
    and `removed`, the deleted (start, end) code point ranges. All other text is unchanged. Spans
    match if their words are equal. The first occurrence, by doc_id and then position, is kept.

    Texts are never truncated. Null text is treated as empty, and text too short for a span is left
    unchanged. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text count as one document and get the same result. Other columns are ignored.
    Empty input returns no rows.
    """
    keyed_docs = select_id_and_text(docs).selectExpr(
        "*", f"coalesce(doc_id, {2**63 - 1}L) AS place", "xxhash64(text) AS content"
    )
    duplicate_spans = materialize_and_release(
        lambda: _cuts(materialize(_hash_spans(keyed_docs, rule)))
    )
    arrow_schema = to_arrow_schema(DataType.fromDDL(_RESULT_SCHEMA))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.RecordBatch.from_pylist(
                [_remove_spans(**row) for row in batch.to_pylist()], arrow_schema
            )

    joined = keyed_docs.join(duplicate_spans, _DOCUMENT, "left").select(
        "doc_id", "text", "cuts"
    )
    return map_batches(joined, deduplicate_batches, _RESULT_SCHEMA)


def find_sentence_boundaries(text: str) -> list[int]:
    """Return sentence boundary offsets, from the first word to the end of the text."""
    start = len(text) - len(text.lstrip())
    boundaries = [start, *map(re.Match.end, _SENTENCE_END.finditer(text, start))]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def _hash_spans(keyed_docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per hashed span. `is_echo` flags in-document duplicates, which need no join."""

    def iter_span_hashes(text: str) -> Iterator[tuple[int, int, int, int, bool]]:
        sentences = [
            text[start:end].split()
            for start, end in pairwise(find_sentence_boundaries(text))
        ]
        words = list(chain.from_iterable(sentences))
        seen = set()
        for start, stop, first, end in rule.spans(list(map(len, sentences))):
            span_text = " ".join(words[start:stop])
            if len(span_text) >= rule.min_chars:
                key = xxhash.xxh3_64_intdigest(span_text.encode()), len(span_text)
                yield *key, first, end, key in seen
                seen.add(key)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            doc_spans = [
                np.fromiter(iter_span_hashes(text), "5u8")
                for text in batch["text"].to_pylist()
            ]
            doc_indices = np.repeat(np.arange(len(batch)), list(map(len, doc_spans)))
            digest, size, first, end, is_local_duplicate = np.concatenate(doc_spans).T
            yield pa.record_batch(
                {
                    "place": batch["place"].take(doc_indices),
                    "content": batch["content"].take(doc_indices),
                    "digest": digest.astype(np.int64),
                    "size": size.astype(np.int32),
                    "first": first.astype(np.int32),
                    "end": end.astype(np.int32),
                    "is_echo": is_local_duplicate.astype(bool),
                }
            )

    schema = "place long, content long, digest long, size int, first int, end int, is_echo boolean"
    return map_batches(keyed_docs, hash_batches, schema)


def _cuts(spans: DataFrame) -> DataFrame:
    """Collect each document's duplicate spans into `cuts`, omitting documents that have none."""
    # Both sides of the join are materialized so Spark can split partitions skewed by common spans.
    local_duplicates = spans.where("is_echo")
    distinct_spans = spans.where("NOT is_echo")
    first_doc = F.min(struct(*_DOCUMENT)).alias("origin")
    shared_spans = materialize(
        distinct_spans.groupBy(*_SPAN)
        .agg(first_doc, F.count("*").alias("n"))
        .where("n > 1")
    )
    cross_doc_duplicates = distinct_spans.join(shared_spans, _SPAN).where(
        struct(*_DOCUMENT) != col("origin")
    )
    by_doc = cross_doc_duplicates.unionByName(
        local_duplicates, allowMissingColumns=True
    ).groupBy(*_DOCUMENT)
    return by_doc.agg(expr("collect_set(shiftleft(bigint(first), 32) | end) AS cuts"))


def _remove_spans(doc_id: int | None, text: str, cuts: Sequence[int] | None) -> dict:
    """Build an output row by removing `cuts`, (first, end) sentence ranges packed into longs."""
    boundaries = find_sentence_boundaries(text)
    merged_ranges = []
    for first, end in (
        divmod(packed_range, 1 << 32) for packed_range in sorted(cuts or ())
    ):
        if merged_ranges and first <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([first, end])
    removed = [(boundaries[first], boundaries[end]) for first, end in merged_ranges]
    offsets = [
        0,
        *(offset for char_range in removed for offset in char_range),
        len(text),
    ]
    remaining = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return {
        "doc_id": doc_id,
        "text": remaining,
        "n_sentences": len(boundaries) - 1,
        "n_removed": sum(end - first for first, end in merged_ranges),
        "removed_chars": len(text) - len(remaining),
        "removed": removed,
    }
