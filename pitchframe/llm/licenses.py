"""Detect license names and notices in texts using an exact set-similarity join with templates.

The first pass counts template words across the corpus to order them by ascending frequency. The
second splits each text into overlapping blocks and joins them with the templates, as described in
`containment_join`. The templates are sent to each task, so only the counts are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists

from pitchframe.llm.containment_join import (
    Blocks,
    PrefixIndex,
    TokenSets,
    expand_ranges,
)
from pitchframe.llm.license_templates import TEMPLATES, Notice, Phrase, Template
from pitchframe.llm.tasks import (
    select_id_and_text,
    map_batches,
    temp_column_name,
    sum_over_batches,
    rebatch_by_text_size,
)
from pitchframe.llm.words import TokenizedWords, words_of
from pitchframe.operators.scans import filter_at_scan
from pitchframe.runtime import advance_state, materialize_lookup

_MIN_STRIDE = 8
_BYTES_PER_BATCH = 1 << 20

_FINDINGS_SCHEMA = """array<struct<label: string, is_phrase: boolean, confirmed: boolean,
    containment: double, first_word: long, end_word: long, start: long, end: long>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    *,
    words_per_pass: int = 250_000,
) -> DataFrame:
    """Return doc_id, n_words, findings, labels and score for each row of `docs` (doc_id, text).

    Each template is compared with blocks of 2s words at stride s, where s is the smallest power of
    two that is at least 8 and at least the template length. A notice matches every block containing
    at least `threshold` of its distinct words, and is `confirmed` if the block has all its required
    words and no barred ones. A phrase matches wherever its words occur consecutively, which is only
    checked in blocks that contain all of them.

    `findings` lists both kinds of match in text order, each with its label, containment, and span
    in words and in code points (zero-based, end-exclusive). `labels` holds the sorted, distinct
    labels of confirmed findings, and `score` is their maximum containment, or 0 if there are none.

    Each pass sends a task templates totalling at most `words_per_pass` words, and no single
    template may exceed that limit. Remaining templates run in further passes, with the same result.

    Texts of any length are scanned in full. A null or empty text has no words and no findings. Null
    ids and duplicate rows are treated like any other row, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    *earlier_batches, last_batch = _batch_templates(templates, words_per_pass)
    scanned = select_id_and_text(docs).withColumn(
        "findings", array().cast(_FINDINGS_SCHEMA)
    )
    for batch in earlier_batches:
        scanned = advance_state(
            scanned,
            lambda df: _append_findings(df, batch, threshold, "text").drop("n_words"),
        )
    confirmed_expr = "filter(findings, finding -> finding.confirmed)"
    return _append_findings(scanned, last_batch, threshold).selectExpr(
        "*",
        f"array_sort(array_distinct({confirmed_expr}.label)) AS labels",
        f"coalesce(array_max({confirmed_expr}.containment), 0D) AS score",
    )


def keep_licensed(
    docs: DataFrame,
    allowed_labels: Collection[str],
    templates: Sequence[Template] = TEMPLATES,
    *,
    keep_unlabelled: bool = True,
    **options,
) -> DataFrame:
    """Filter `docs` to rows whose `scan_licenses` labels are all allowed, preserving all columns.

    Any label outside `allowed_labels` drops the row, so allowing `cc-by` does not allow `cc-by-nc`.
    Unlabelled texts, including null and empty ones, are kept unless `keep_unlabelled` is False.

    Texts of any length are scanned in full. If a row is dropped, so is every row with the same id,
    including null. Empty input returns no rows. Raises ValueError for a label that no template has.
    """
    if unknown := set(allowed_labels) - {template.label for template in templates}:
        raise ValueError(f"No templates have the labels {sorted(unknown)}.")
    is_rejected = exists("labels", lambda label: ~label.isin(*allowed_labels))
    if not keep_unlabelled:
        is_rejected |= F.size("labels") == 0
    rejected_id_col = temp_column_name()
    rejected = scan_licenses(docs, templates, **options).where(is_rejected)
    rejected_ids = materialize_lookup(
        rejected.select(col("doc_id").alias(rejected_id_col)).distinct()
    )
    join_condition = col("doc_id").eqNullSafe(col(rejected_id_col))
    return filter_at_scan(
        docs, lambda df: df.join(rejected_ids, join_condition, "left_anti")
    )


def _batch_templates(
    templates: Sequence[Template], max_words: int
) -> list[list[Template]]:
    """Split the templates into batches of at most `max_words` words."""
    batches, remaining_capacity = [], 0
    for template in templates:
        text_words, *constraints = _get_template_words(template)
        size = len(text_words) + sum(map(len, constraints))
        if not text_words or size > max_words:
            raise ValueError(
                f"All templates need 1 to {max_words} words, also {template.label!r}."
            )
        if size > remaining_capacity:
            batches.append([])
            remaining_capacity = max_words
        batches[-1].append(template)
        remaining_capacity -= size
    if not batches:
        raise ValueError("There are no templates.")
    return batches


def _append_findings(
    df: DataFrame, templates: Sequence[Template], threshold: float, *extra_cols: str
) -> DataFrame:
    """Add the matches for `templates` to the `findings` column of `df`."""
    template_words = {
        word
        for template in templates
        for part in _get_template_words(template)
        for word in part
    }
    vocabulary = sort_vocabulary_by_frequency(df, sorted(template_words))
    by_stride = defaultdict(list)
    for template in templates:
        length = len(words_of(template.text))
        by_stride[max(1 << (length - 1).bit_length(), _MIN_STRIDE)].append(template)
    matchers = [
        TemplateMatcher(*group, vocabulary, threshold) for group in by_stride.items()
    ]
    passthrough_cols = ["doc_id", *extra_cols, "findings"]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BYTES_PER_BATCH):
            words = TokenizedWords(batch["text"])
            token_ids = _lookup_token_ids(words, vocabulary)
            findings = pa.concat_batches(
                [matcher.find(words, token_ids) for matcher in matchers]
            )
            columns = [
                *batch.select(passthrough_cols).columns,
                words.counts,
                _group_findings_by_text(findings, words),
            ]
            yield pa.record_batch(columns, [*passthrough_cols, "n_words", "found"])

    schema = f"{df.select(*passthrough_cols).schema.toDDL()}, n_words long, found {_FINDINGS_SCHEMA}"
    sortable_expr = "transform(findings || found, it -> struct(it.first_word, it.end_word, it AS it))"
    return map_batches(df, scan_batches, schema).selectExpr(
        "doc_id", *extra_cols, "n_words", f"sort_array({sortable_expr}).it AS findings"
    )


def sort_vocabulary_by_frequency(
    docs: DataFrame, vocabulary: Sequence[bytes]
) -> pa.Array:
    """Sort `vocabulary` by ascending frequency in `docs`, preserving the input order for ties."""
    vocab_array = pa.array(vocabulary, pa.large_binary())

    def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
        chunks = rebatch_by_text_size([batch], _BYTES_PER_BATCH)
        token_ids = (
            _lookup_token_ids(TokenizedWords(chunk["text"]), vocab_array)
            for chunk in chunks
        )
        return sum(
            np.bincount(ids[ids >= 0], minlength=len(vocab_array)) for ids in token_ids
        )

    [counts] = sum_over_batches(
        docs.select("text"), count_tokens, (1, len(vocab_array))
    )
    return vocab_array.take(np.argsort(counts, kind="stable"))


class TemplateMatcher:
    """Matches text blocks against templates that share the same block size."""

    def __init__(
        self,
        stride: int,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        threshold: float,
    ):
        word_to_id = {
            word: token_id for token_id, word in enumerate(vocabulary.to_pylist())
        }
        self._wordings, required, barred = (
            [[word_to_id[word] for word in part] for part in parts]
            for parts in zip(*map(_get_template_words, templates))
        )
        self._stride = stride
        self._labels = pa.array([template.label for template in templates])
        self._is_phrase = np.array(
            [isinstance(template, Phrase) for template in templates]
        )
        self._required = TokenSets.of(required)
        self._barred = TokenSets.of(barred)
        token_sets = TokenSets.of(self._wordings)
        min_overlaps = [
            math.ceil(Fraction(str(threshold)) * size)
            for size in token_sets.sizes.tolist()
        ]
        self._index = PrefixIndex(
            token_sets, np.where(self._is_phrase, token_sets.sizes, min_overlaps)
        )

    def find(self, words: TokenizedWords, token_ids: np.ndarray) -> pa.RecordBatch:
        """Return the findings for a batch of texts, with word offsets relative to the batch."""
        blocks = Blocks(words, token_ids, self._stride)
        block_ids, template_ids, containment = self._index.join(blocks)
        n_missing = self._required.sizes[template_ids] - blocks.overlaps(
            block_ids, self._required, template_ids
        )
        confirmed = (n_missing == 0) & (
            blocks.overlaps(block_ids, self._barred, template_ids) == 0
        )
        starts = blocks.first_words[block_ids]
        ends = blocks.end_words[block_ids]
        block_matches = self._described(
            template_ids, confirmed, containment, starts, ends
        )
        phrase_matches = (
            self._places(
                phrase_id,
                token_ids,
                starts[template_ids == phrase_id],
                ends[template_ids == phrase_id],
            )
            for phrase_id in np.unique(template_ids[self._is_phrase[template_ids]])
        )
        return pa.concat_batches(
            [block_matches.filter(~self._is_phrase[template_ids]), *phrase_matches]
        )

    def _places(
        self,
        phrase_id: int,
        token_ids: np.ndarray,
        block_starts: np.ndarray,
        block_ends: np.ndarray,
    ) -> pa.RecordBatch:
        """Find exact occurrences of a phrase within the blocks that contain all its words."""
        phrase_tokens = self._wordings[phrase_id]
        starts = expand_ranges(
            block_starts,
            np.maximum(block_ends - block_starts - len(phrase_tokens) + 1, 0),
        )[1]
        for offset, token_id in enumerate(phrase_tokens):
            starts = starts[token_ids[starts + offset] == token_id]
        starts = np.unique(starts)
        columns = np.broadcast_arrays(
            phrase_id, True, 1.0, starts, starts + len(phrase_tokens)
        )
        return self._described(*map(np.ascontiguousarray, columns))

    def _described(
        self, template_ids: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [self._labels.take(template_ids), self._is_phrase[template_ids], *columns],
            [
                "label",
                "is_phrase",
                "confirmed",
                "containment",
                "first_word",
                "end_word",
            ],
        )


def _get_template_words(template: Template) -> list[list[bytes]]:
    """Return the template's text words, required words and barred words."""
    constraints = (
        (template.required, template.barred)
        if isinstance(template, Notice)
        else ("", "")
    )
    return list(map(words_of, (template.text, *constraints)))


def _lookup_token_ids(words: TokenizedWords, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words.spellings, vocabulary).fill_null(-1).to_numpy()


def _group_findings_by_text(
    findings: pa.RecordBatch, words: TokenizedWords
) -> pa.ListArray:
    """Group findings into one list per text, with offsets relative to the start of that text."""
    findings = findings.sort_by("first_word")
    starts = findings["first_word"].to_numpy()
    ends = findings["end_word"].to_numpy()
    text_starts = words.offsets[words.owners[starts]]
    columns = dict(zip(findings.column_names, findings.columns))
    columns |= {"first_word": starts - text_starts, "end_word": ends - text_starts}
    columns |= zip(("start", "end"), words.spans(starts, ends - 1))
    list_offsets = pa.array(np.searchsorted(starts, words.offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(columns).to_struct_array()
    )
