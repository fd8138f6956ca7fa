"""Tests for sentence span deduplication against a brute-force search of all spans."""

from __future__ import annotations

import random
from itertools import accumulate, combinations, pairwise

from pitchframe.llm import queries, remove_repeated_spans
from pitchframe.llm.sentence_spans import SpanRule, find_sentence_boundaries
from tests.compare import assert_same_rows, records, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose


def split_sentences(text: str) -> list[str]:
    return [text[start:end] for start, end in pairwise(find_sentence_boundaries(text))]


def reference_deduplicated_texts(corpus):
    """Remove sentences within any previously seen span of at least three sentences or 16 words."""
    seen = set()
    for doc_id, text in sorted(corpus):
        sentences, removed = split_sentences(text), set()
        for first, end in combinations(range(len(sentences) + 1), 2):
            words = tuple(" ".join(sentences[first:end]).split())
            if end - first >= 3 or len(words) >= 16:
                removed.update(range(first, end) if words in seen else ())
                seen.add(words)
        word_offsets = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
        for start in range(word_offsets[-1] - 16 + 1):
            stop = start + 16
            words = " ".join(text.split()[start:stop])
            contained = [
                i
                for i, (a, b) in enumerate(pairwise(word_offsets))
                if start <= a and b <= stop
            ]
            removed.update(contained if words in seen else ())
            seen.add(words)
        retained_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        yield doc_id, text[: len(text) - len(text.lstrip())] + retained_text, len(
            sentences
        ), len(removed)


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    text = ' Pi is 3.14 here. "Really?!" Yes…\n\n No stop\nfirst。second'
    expected = [
        "Pi is 3.14 here. ",
        '"Really?!" ',
        "Yes…\n\n ",
        "No stop\n",
        "first。",
        "second",
    ]
    assert split_sentences(text) == expected


def test_span_deduplication_matches_brute_force(any_session):
    rng = random.Random(3)
    sentence_pool = [
        prose(size, size).replace(".", "") + "." for size in (1, 2, 5, 9, 14, 26)
    ]
    samples = (rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(80))
    corpus = list(enumerate(rng.choice(" \n").join(sentences) for sentences in samples))
    result = remove_repeated_spans(make_documents(any_session, corpus))
    expected = list(reference_deduplicated_texts(corpus))
    assert_same_rows(
        rows(result, "doc_id", "text", "n_sentences", "n_removed"), expected
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = prose(0, 55)
    parts = {seed: (prose(seed, 40), prose(1000 + seed, 30)) for seed in range(1, 60)}
    corpus = [
        (seed, f"{head}\n{passage} {tail}") for seed, (head, tail) in parts.items()
    ]
    unique_docs = [(seed, f"Yes. No. {prose(seed, 200)}") for seed in range(100, 140)]
    deduplicated_df = remove_repeated_spans(make_documents(spark, corpus + unique_docs))
    result = {row["doc_id"]: row for row in records(deduplicated_df)}
    assert all(
        result[doc_id]["text"] == text for doc_id, text in [corpus[0], *unique_docs]
    )
    for seed, (head, tail) in list(parts.items())[1:]:
        assert result[seed]["text"] == f"{head}\n{tail}"
        assert result[seed]["removed"] == [
            {"start": len(head) + 1, "end": len(head + passage) + 2}
        ]
        assert result[seed]["removed_chars"] == len(passage) + 1


def test_removes_duplicate_line_of_three_short_sentences(spark):
    line = "All rights are kept here. Share. Sign up.\n"
    parts = [(f"{prose(seed, 40)}\n", prose(100 + seed, 30)) for seed in range(10)]
    corpus = list(enumerate(map(line.join, parts)))
    result = remove_repeated_spans(make_documents(spark, corpus))
    expected = [corpus[0], *enumerate(map("".join, parts[1:]), 1)]
    assert_same_rows(rows(result, "doc_id", "text"), expected)


def test_removes_short_and_unspaced_duplicates_unless_below_min_chars(spark):
    short = "Sign up. Log in. Read more."
    unspaced = "".join(
        f"这是为了测试而编写的第{number}个没有空格的句子。" for number in "一二三四五"
    )
    docs = make_documents(spark, enumerate([short, unspaced, short, unspaced]))

    def deduplicate_texts(*rule) -> list[str]:
        return [row[1] for row in sorted(rows(remove_repeated_spans(docs, *rule)))]

    assert deduplicate_texts() == [short, unspaced, "", ""]
    assert deduplicate_texts(SpanRule(min_chars=40)) == [short, unspaced, short, ""]


def test_removes_only_complete_sentences_from_unaligned_duplicate(spark):
    def make_clause(seed: int, n_words: int) -> str:
        return prose(seed, n_words).replace(".", "").lower()

    corpus = [(1000 + seed, prose(1000 + seed, 200)) for seed in range(40)]
    expected = list(corpus)
    for size in range(1, 41):
        context_size = 51 + size % 10 - size
        sentence = f"{make_clause(size, size)}. "
        prefix_size = random.Random(size).randrange(1, context_size)
        prefix = make_clause(100 + size, prefix_size)
        suffix = make_clause(200 + size, context_size - prefix_size)
        for doc_id, retained_text in ((300 + size, sentence), (400 + size, "")):
            head = f"{make_clause(doc_id, 7)} {prefix}. "
            tail = f"{suffix} {prose(200 + doc_id, 30)}"
            corpus.append((doc_id, head + sentence + tail))
            expected.append((doc_id, head + retained_text + tail))
    result = remove_repeated_spans(make_documents(spark, corpus))
    assert_same_rows(rows(result, "doc_id", "text"), expected)


def test_handles_edge_cases(spark):
    passage = prose(1, 60)
    long_text = prose(2, 150_000)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, passage),
        (50, passage),
        (60, long_text),
    ]
    duplicates = [(None, passage), (70, passage.replace(" ", "  ")), (80, long_text)]
    repeated = prose(3, 40)
    result = remove_repeated_spans(
        make_documents(spark, [*unchanged, *duplicates, (90, f"{repeated} " * 3)])
    )
    expected = [(doc_id, text or "") for doc_id, text in unchanged]
    expected += [(doc_id, "") for doc_id, _ in duplicates] + [(90, f"{repeated} ")]
    assert_same_rows(rows(result, "doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()


def test_deduplication_job_empties_later_duplicates_in_sample_data(spark, small_tables):
    texts = dict(
        rows(
            queries.read_input_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    result = dict(
        rows(queries.deduplicate_passages(spark, small_tables), "doc_id", "text")
    )
    first_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    duplicate_ids = [
        id_
        for id_, text in texts.items()
        if first_ids[text] < id_ and len(text.split()) >= 25
    ]
    assert duplicate_ids and all(not result[doc_id].strip() for doc_id in duplicate_ids)
    assert sum(result[doc_id] == text for doc_id, text in texts.items()) > 0.6 * len(
        texts
    )
