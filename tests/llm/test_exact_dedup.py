"""Test exact deduplication against a dict-based reference implementation."""

import re

import pytest

from fraudlake.llm.dedup.exact import find_exact_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    odd_corpus,
    generate_text,
)
from tests.support import as_dict


def assert_duplicate_groups(result_df, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text), []).append(doc_id)
    expected = {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }
    assert as_dict(result_df, "doc_id", "keep_id", "group_size", "kept") == expected


def test_detects_single_byte_differences_at_every_level(spark):
    base = generate_text(1, 12)
    texts = dict(
        enumerate(
            [base] * 40 + [base[:i] + "#" + base[i + 1 :] for i in range(len(base))] * 2
        )
    )
    assert_duplicate_groups(
        find_exact_duplicates(
            make_corpus(spark, texts), first_digit_bytes=3, digit_growth=3
        ),
        texts,
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = dict(
        enumerate(
            [
                "a b",
                "a \t\r\n\v\fb",
                "a\nb",
                " a b",
                "\n\na  b",
                "a b ",
                "a\u00a0b",
                "A b",
                "a b\0",
            ]
        )
    )
    assert_duplicate_groups(find_exact_duplicates(make_corpus(spark, texts)), texts)


def test_handles_edge_case_rows(spark):
    assert_duplicate_groups(find_exact_duplicates(odd_corpus(spark)), EDGE_CASE_TEXTS)


def test_handles_empty_input(spark):
    assert_duplicate_groups(find_exact_duplicates(empty_corpus(spark)), {})


def test_rejects_zero_first_digit_bytes(spark):
    with pytest.raises(ValueError, match="digit"):
        find_exact_duplicates(empty_corpus(spark), first_digit_bytes=0)
