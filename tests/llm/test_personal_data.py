"""Tests for PII detection and redaction. All addresses, numbers, keys and names are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import find_personal_data, queries, redact_personal_data
from pitchframe.llm.label_model import fit_span_classifier
from pitchframe.llm.labelers import RULES
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, junk, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *" .-+@()_%a07é😀\n",
    *("ann@example.org", "x@y.z", "10.20.30.40", "1.2.3.256", "000001.2.3.4", "9" * 25),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "+1 (202) 555-0143",
        "+4930",
    ),
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def base_spans(spans: list[dict]) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1_500)
    ]
    corpus = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "x@y.z"), (0, texts[0])]
    actual = rows(find_personal_data(make_documents(spark, corpus)))
    expected = [(doc_id, reference_spans(text)) for doc_id, text in corpus]
    assert_same_rows(
        [(doc_id, base_spans(spans)) for doc_id, spans in actual], expected
    )


def test_long_and_adversarial_texts_are_fully_scanned(spark):
    prefixes = ["a" * 300_000, "7" * 300_000, "1 " * 100_000, "1." * 50_000]
    prefixes += ["+1" + " " * 100_000, "Aa " * 9_000]
    texts = [f"{prefix}; end@example.org" for prefix in prefixes] + [
        "é x@example.org " * 20_000
    ]
    texts.append("a@b" + ".c" * 100_000)
    result = redact_personal_data(make_documents(spark, enumerate(texts)))
    redacted = [text for _, text in sorted(rows(result, "doc_id", "text"))]
    assert all(text.endswith("; [EMAIL]") for text in redacted[: len(prefixes)])
    assert redacted[len(prefixes) :] == ["é [EMAIL] " * 20_000, "[EMAIL]"]


def test_classifier_adds_spans_and_preserves_clean_texts(spark):
    cases = {
        "Please call (202) 555-0143 today.": "Please call [PHONE] today.",
        "Or +1 (202) 555-0143, any time.": "Or [PHONE], any time.",
        "Write to ann [at] example [dot] org now.": "Write to [EMAIL] now.",
        "The SSN is 123-45-6789.": "The SSN is [NATIONAL_ID].",
        "IBAN: DE89 3704 0044 0532 0130 00, thanks.": "IBAN: [ACCOUNT], thanks.",
        f'token = "{"0a1b2c3d" * 5}" here': 'token = "[SECRET]" here',
        "Dear Maria Examplova, hello.": "Dear [NAME], hello.",
        "\ufeff😀 a@b.org\ufeff 10.1.2.3é": "\ufeff😀 [EMAIL]\ufeff [IP]é",
        "10.1.2.3@example.org or +4111 1111 1111 1111": "[EMAIL] or [PHONE]",
    }
    clean_texts = [
        "In 1999 we sold 25 000 units, order 1234567890123.",
        f"See commit {'0a1b2c3d' * 5} under the Apache License, Version 2.0.",
        "The path best-ways-to-cook-10-eggs-at-home near Central Park.",
        *EDGE_CASE_TEXTS,
        *(make_text(seed, 60) for seed in range(30) for make_text in (prose, junk)),
    ]
    cases |= {text: text for text in clean_texts}
    docs = make_documents(spark, enumerate(cases))
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert [text for _, text in sorted(rows(redacted_df, "doc_id", "text"))] == list(
        cases.values()
    )


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, small_tables):
    redacted_df = redact_personal_data(
        queries.read_input_table(spark, small_tables, "documents")
    )
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange|ExistingRDD", plan)


@pytest.mark.parametrize("rules", [1, len(RULES)])
def test_recovers_labeler_reliabilities_without_ground_truth(spark, rules):
    rng = np.random.default_rng(0)
    true_reliabilities = [0.95, 0.85, 0.7, 0.55]
    labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((len(labels), 4)) < true_reliabilities, labels, -labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    evidence = np.hstack([votes, np.zeros_like(votes)]).tolist()
    spans = pa.table({"rule": np.arange(len(votes)) % rules, "evidence": evidence})
    model = fit_span_classifier(spark.createDataFrame(spans))
    assert list(model.reliabilities.values()) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_patterns_on_sample_data(spark, small_tables):
    texts = dict(
        rows(
            queries.read_input_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    report = rows(queries.build_personal_data_report(spark, small_tables))
    assert sorted(row[0] for row in report) == sorted(texts)
    for doc_id, *counts, digest, reported_spans in report:
        spans = reference_spans(texts[doc_id])
        span_keys = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(span_keys).encode()).hexdigest()
        assert [
            key for key in reported_spans.split(",") if key in span_keys
        ] == span_keys
        assert not reported_spans or re.search("[0-9]", texts[doc_id])


def test_redacts_ipv6_and_street_addresses(spark):
    # The IP and street addresses are synthetic.
    pii_cases = {
        "from 2001:db8:0:1:2:3:4:abcd today": "from [IP] today",
        "client 2001:db8::8a2e:7334.": "client [IP].",
        "send it to 221 Elmbrook Street, please": "send it to [ADDRESS], please",
        "she lives at 7 Old Mill Way now": "she lives at [ADDRESS] now",
    }
    clean_texts = [
        "at 12:30:45",
        "call add::face()",
        "via fe80::1",
        "01:23:45:67:89:ab:cd:ef",
    ]
    clean_texts += ["the 2020 Supreme Court term", "a:" * 50_000, "1 Aa " * 5_000]
    expected = pii_cases | {text: text for text in clean_texts}
    redacted_df = redact_personal_data(make_documents(spark, enumerate(expected)))
    assert sorted(rows(redacted_df, "doc_id", "text")) == list(
        enumerate(expected.values())
    )
