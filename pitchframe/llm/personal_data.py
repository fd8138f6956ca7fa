"""Detect and redact personal data (PII) with weak supervision, using only Spark SQL functions.

`labelers` generates candidate spans and votes on them, and `label_model` learns how reliable each
labeler is. Spans are stored as an array in each row, so only vote pattern counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    col,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from pitchframe.llm.label_model import SpanClassifier, fit_span_classifier
from pitchframe.llm.labelers import CONTEXT_CHARS, KINDS, LABELERS, RULES, Rule
from pitchframe.llm.tasks import select_id_and_text, temp_column_name, sanitize_text
from pitchframe.runtime import materialize

_CANDIDATES_SCHEMA = "array<struct<start: int, end: int, rule: int, base: boolean, evidence: array<int>>>"


def find_personal_data(docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Return doc_id and the personal data `spans` for each row of `docs` (doc_id, text).

    A span has a kind, start and end offsets in code points (end exclusive), `base`, and the
    classifier's `score`. Base spans are valid email addresses, IPv4 addresses, card numbers and
    international phone numbers, leftmost and non-overlapping within a kind. They are always kept.
    The classifier is fitted on all candidates in the table. Other candidates are kept if they score
    at least `threshold`, have a positive vote, and are not contained in another span. Spans are
    sorted by start, then by `labelers.KINDS`.

    Null or empty texts have no spans, and texts are never truncated. Duplicate rows and null ids
    are processed normally, other columns are ignored, and empty input returns an empty result.
    """
    texts = select_id_and_text(docs)
    candidates_df = materialize(
        texts.select("doc_id", candidates(col("text")).alias("candidates"))
    )
    classifier = fit_span_classifier(candidates_df.select(inline("candidates")))
    spans = _filter_accepted_spans(col("candidates"), classifier, threshold)
    return candidates_df.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a tag such as [EMAIL].

    Overlapping spans are merged and use the first span's tag. All rows are kept, null texts stay
    null, and other columns are unchanged. The texts are read twice and never shuffled.
    """
    candidate_spans = candidates(sanitize_text("text"))
    # Use an outer explode so Spark does not infer a filter that runs the search a second time.
    candidates_df = docs.select(inline_outer(candidate_spans)).where("rule IS NOT NULL")
    classifier = fit_span_classifier(candidates_df)
    spans_col = temp_column_name()
    with_spans = docs.withColumn(
        spans_col, _filter_accepted_spans(candidate_spans, classifier, threshold)
    )
    redacted = when(
        size(spans_col) > 0,
        _replace_spans_with_tags(sanitize_text("text"), col(spans_col)),
    )
    return with_spans.withColumn("text", redacted.otherwise(col("text"))).drop(
        spans_col
    )


def candidates(text: Column) -> Column:
    """Return the candidate spans matched by any rule in `text`, each with its evidence."""
    prefilters = list(dict.fromkeys(rule.needs for rule in RULES))
    empty_spans = array().cast(_CANDIDATES_SCHEMA)

    def apply_rules(text: Column, prefilter_hits: Column) -> Column:
        return concat(
            *(
                when(
                    prefilter_hits[prefilters.index(rule.needs)],
                    _find_candidate_spans(text, rule),
                ).otherwise(empty_spans)
                for rule in RULES
            )
        )

    def prefilter_and_search(text: Column) -> Column:
        return _let(
            array(*map(text.rlike, prefilters)), lambda hits: apply_rules(text, hits)
        )

    return _let(text, prefilter_and_search)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return transform(array(value), lambda computed: func(computed))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling strides. Appending would take quadratic time."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))
        return aggregate(levels, values, scan_level)

    return _let(values.cast("array<int>"), scan)


def _find_candidate_spans(text: Column, rule: Rule) -> Column:
    """Return the candidate spans for one rule.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = get(matches, i)
            before = right(get(gaps, i), lit(CONTEXT_CHARS))
            after = left(get(gaps, i + 1), lit(2))
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(RULES.index(rule)).alias("rule"),
                (rule.base(value) if rule.base else lit(False)).alias("base"),
                _let(before, lambda before: rule.evidence(value, before, after)).alias(
                    "evidence"
                ),
            )

        lengths = transform(
            matches, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(_prefix_scan(lengths, lambda acc, x: acc + x), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = _let(split(text, rule.pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(
            array().cast(_CANDIDATES_SCHEMA)
        )

    return _let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _filter_accepted_spans(
    candidate_spans: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    kind_by_rule = lit([KINDS.index(rule.kind) for rule in RULES])

    def score_span(span: Column) -> Column:
        has_support = array_max(F.slice(span["evidence"], 1, len(LABELERS))) > 0
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            (~span["base"]).alias("added"),
            get(kind_by_rule, span["rule"]).alias("kind"),
            classifier.probability(span["rule"], span["evidence"]).alias("score"),
            has_support.alias("has_support"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return _let(
            _running_max_end(transform(spans, lambda span: -span["minus_end"])),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: ~span["added"]
                | (-span["minus_end"] > get(max_ends, i)),
            ),
        )

    def to_sortable_output(span: Column) -> Column:
        output_span = struct(
            get(lit(list(KINDS)), span["kind"]).alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["added"]).alias("base"),
            span["score"].alias("score"),
        )
        sort_keys = span["start"].alias("start"), span["kind"].alias("kind")
        return struct(*sort_keys, output_span.alias("report"))

    accepted_spans = F.filter(
        transform(candidate_spans, score_span),
        lambda span: ~span["added"]
        | span["has_support"] & (span["score"] >= threshold),
    )
    final_spans = _let(sort_array(accepted_spans), drop_nested_spans)
    return sort_array(transform(final_spans, to_sortable_output))["report"]


def _running_max_end(ends: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return _prefix_scan(concat(array(lit(0)), ends), greatest)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text` with tags. Fixed-width UTF-32 avoids scanning for byte offsets."""

    def redact(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to keep any in the text.
            chunk = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def build_tagged_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            start = get(max_ends, i)
            return when(
                span["start"] >= start, concat(slice_text(start, span["start"]), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(encoded), 2))
        return concat(array_join(transform(spans, build_tagged_segment), ""), suffix)

    return _let(
        encode(text, "UTF-32"),
        lambda encoded: _let(
            _running_max_end(spans["end"]), lambda max_ends: redact(encoded, max_ends)
        ),
    )
