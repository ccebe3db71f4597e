"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlake.llm.dedup import substrings
from fraudlake.llm.dedup.substrings import remove_repeated_passages
from fraudlake.llm.dedup.windows import Windows
from fraudlake.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    odd_corpus,
    generate_text,
    split_words,
)
from tests.support import as_dict


def assert_duplicate_substrings_removed(result_df, texts, window=20):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        expected[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    actual = as_dict(result_df, "doc_id", "n_words", "n_removed", "text")
    assert {
        doc_id: (*counts, split_words(text))
        for doc_id, (*counts, text) in actual.items()
    } == expected


@pytest.mark.parametrize("window, first_level", [(8, 2), (7, 2), (2, 5)])
def test_two_word_vocabulary_where_all_short_windows_repeat(spark, window, first_level):
    rng = random.Random(window)
    texts = {
        rng.randrange(-999, 999): " ".join(rng.choices("ab", k=rng.randrange(30)))
        for _ in range(40)
    }
    options = {"first_level_words": first_level, "bucket_text_bytes": 50}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_duplicate_substrings_removed(
            remove_repeated_passages(make_corpus(spark, texts), window, **options),
            texts,
            window,
        )


def test_keeps_first_occurrence_and_whitespace_around_removed_passage(spark):
    passage = generate_text("shared", 20)
    short_passage = generate_text("too short", 19)
    texts = {
        7: f"Head:\n\t{passage}\n\nTail  {short_passage}\n",
        3: f"{short_passage} and {passage}",
        9: "ha " * 21,
    }
    assert as_dict(
        remove_repeated_passages(make_corpus(spark, texts)), "doc_id", "text"
    ) == {
        3: texts[3],
        7: f"Head:\n\tTail  {short_passage}\n",
        9: "ha ",
    }


def test_handles_edge_case_rows(spark):
    assert_duplicate_substrings_removed(
        remove_repeated_passages(odd_corpus(spark)), EDGE_CASE_TEXTS
    )


def test_handles_empty_input_and_no_duplicates(spark):
    assert_duplicate_substrings_removed(
        remove_repeated_passages(empty_corpus(spark)), {}
    )
    assert_duplicate_substrings_removed(
        remove_repeated_passages(make_corpus(spark, [generate_text(1), "a"])),
        {0: generate_text(1), 1: "a"},
    )


def test_passage_in_every_document_does_not_cause_bucket_skew():
    batch = pa.record_batch(
        {"doc_id": range(5000), "text": ["one two three four five"] * 5000}
    )
    [packed_batch] = substrings._build_first_level(
        iter([batch]), growth=[1, 1, 2], buckets=16
    )
    assert (
        max(len(names) // 8 for names in packed_batch["names"].to_pylist()) < 5000 / 8
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**31 - 1),
            st.integers(0, 2),
        )
    )
)
def test_windows_pack_unpack_round_trip(rows):
    doc_id, start, state = np.array(rows, np.int64).reshape(-1, 3).T.copy()
    original = Windows(
        doc_id,
        start.astype(np.int32),
        np.arange(len(rows), dtype=np.uint64),
        state.astype(np.uint8),
    )
    unpacked = Windows.unpack(original.pack(original.name, buckets=3))
    unpacked = unpacked.take(np.argsort(unpacked.name))
    assert (
        list(
            zip(
                unpacked.doc_id.tolist(),
                unpacked.start.tolist(),
                unpacked.state.tolist(),
            )
        )
        == rows
    )
