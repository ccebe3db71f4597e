"""Tests for PII detection: validated spans against reference regexes, model spans against held-out sentences.

All addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import pytest

from fraudlake.llm import queries
from fraudlake.llm.privacy.detector import fit_default_detector, fit_detector
from fraudlake.llm.privacy.examples import generate_synthetic_examples
from fraudlake.storage import materialize
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    odd_corpus,
)
from tests.support import as_dict, collect_column, read_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_default_detector(spark)


def test_validated_spans_are_leftmost_matches_that_pass_validation(spark, detector):
    fragments = [
        *"  ..--@+()_😀\n",
        "a",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "4" + "1" * 15,
        "+1 555 0100",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "4111111111111111@a.b",
    ]
    validated_df = (
        detector.spans(make_corpus(spark, texts))
        .filter("is_proven")
        .select("doc_id", "kind", "start", "end")
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_validated_spans(text)
    ]
    assert {span[1] for span in expected} == PII_RULES.keys()
    assert sorted(map(tuple, validated_df.collect())) == sorted(expected)


def test_model_uses_context_to_redact_pii_missed_by_rules(spark, detector):
    redactions = {
        "Write to jo [at] example [dot] org today.": "Write to <EMAIL> today.",
        "😀 zoé.roy@example.fr, thanks": "😀 <EMAIL>, thanks",
        "Blocked 192[.]0[.]2[.]7 and 2001:db8::8a2e:7334 twice": "Blocked <IP> and <IP> twice",
        "Paid by 3782 822463 10005.": "Paid by <CARD>.",
        "Use 4111 1111 1111 1111 12 30 now": "Use <CARD> 12 30 now",
        "Ring (212) 555-0147 or +1 212 555 0148": "Ring <PHONE> or <PHONE>",
        "Phone: 2125550147": "Phone: <PHONE>",
    }
    non_pii_texts = [
        "Order 2125550147",
        "On 2026-01-05 at 12:30:45 it cost $1,250,000",
        "Pi is 3.14159265; look at x.com",
    ]
    redacted = collect_column(
        detector.redact(make_corpus(spark, [*redactions, *non_pii_texts])),
        "text",
        "doc_id",
    )
    assert redacted == [*redactions.values(), *non_pii_texts]


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    held_out_df = materialize(generate_synthetic_examples(spark, 2000, seed=1))
    span_columns = ["doc_id", "kind", "start", "end"]
    true_spans = set(map(tuple, held_out_df.dropna().select(*span_columns).collect()))
    detected = {
        tuple(span): is_validated
        for *span, is_validated in detector.spans(held_out_df)
        .select(*span_columns, "is_proven")
        .collect()
    }
    model_spans = {span for span, is_validated in detected.items() if not is_validated}
    assert len(true_spans & detected.keys()) >= 0.97 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.97 * len(model_spans) > 500


def test_handles_long_repetitive_texts_and_thousands_of_spans(spark, detector):
    texts = [
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "+1" + "(" * 100_000,
        f"{LONG_TEXT} x@y.z",
        "10.0.0.1, " * 3000,
    ]
    counts_df = detector.spans(make_corpus(spark, texts)).groupBy("doc_id").count()
    assert as_dict(counts_df, "doc_id", "count") == {1: 1, 3: 1, 4: 3000}


def test_handles_edge_case_rows_and_empty_input(spark, detector):
    assert (
        as_dict(detector.redact(odd_corpus(spark)), "doc_id", "text") == EDGE_CASE_TEXTS
    )
    assert detector.redact(empty_corpus(spark)).isEmpty()


def test_detects_only_validated_spans_without_training_examples(spark):
    empty_df = generate_synthetic_examples(spark, 0)
    assert collect_column(
        fit_detector(empty_df, empty_df).spans(
            make_corpus(spark, ["x@y.zz (212) 555-0147"])
        ),
        "kind",
    ) == ["email"]


def test_pii_report_matches_reference_on_sample_corpus(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        row, spans = report.pop(doc["doc_id"]), [
            "{}:{}:{}".format(*span) for span in find_validated_spans(doc["text"])
        ]
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span.startswith(kind) for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert row.spans == "" or re.search("[0-9@]", doc["text"])
    assert not report
