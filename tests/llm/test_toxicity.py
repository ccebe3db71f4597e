"""Tests for toxicity segments against a reference and scores against held-out labels. The insults are synthetic."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlake.llm import queries
from fraudlake.llm.toxicity.model import fit_toxicity_model
from fraudlake.llm.toxicity.segments import find_maximal_segments
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    odd_corpus,
    generate_text,
    split_words,
)
from tests.support import as_dict, collect_column, read_rows, table

INSULTS = ("zorkhead", "zorkface", "quaxling")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = split_words(generate_text(seed))
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n) if n % 4 == 0 else generate_text(n) for n in range(400)
    ] + [f"{generate_toxic_text(0)} bystander"] * 60
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(len(texts))]
    return fit_toxicity_model(
        make_corpus(spark, texts),
        table(spark, LABEL_SCHEMA, [*labels, (0, 0), (1, None), (None, 1), (9999, 1)]),
    )


def compute_expected_segments(scores, offset=0):
    """Return all maximal segments by finding the highest-scoring one and recursing on both sides."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for b in range(len(scores))
        for a in range(b + 1)
    ]
    total, _, first, last = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = (scores[:first], offset)
    right = (scores[last + 1 :], offset + last + 1)
    return [
        *compute_expected_segments(*left),
        (offset + first, offset + last, total),
        *compute_expected_segments(*right),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4]), max_size=30))
def test_finds_all_maximal_segments(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, background=-2) == compute_expected_segments(
        scores
    )


def test_detects_passages_in_long_text_regardless_of_position_and_spelling(
    spark, model
):
    first_passage = "ZORKHEAD,quaxling «zorkface"
    last_passage = "zorkling! you Quaxling zorkhead"
    text = f"😀 {first_passage} {LONG_TEXT} {last_passage}."
    [result] = model.score(make_corpus(spark, [text])).collect()
    assert result.score > 0.9
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first_passage,
        last_passage,
    ]
    assert all(passage.p_value < 0.001 for passage in result.passages)


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark, model):
    scores = collect_column(
        model.score(
            make_corpus(
                spark,
                ["bystander " * 5, generate_text("new"), generate_toxic_text("new")],
            )
        ),
        "score",
        "doc_id",
    )
    assert scores == pytest.approx([0, 0, 1], abs=0.1)


def test_benign_words_sharing_a_prefix_with_one_insult_are_not_flagged(spark, model):
    texts = [
        f"{generate_text('new')} {suffix}"
        for suffix in ("quality quarter quantum", "quaxlings " * 3, "zorkling " * 3)
    ]
    assert collect_column(
        model.score(make_corpus(spark, texts)), "score", "doc_id"
    ) == pytest.approx([0, 1, 1], abs=0.1)


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = odd_corpus(spark)
    assert as_dict(model.score(docs_df), "doc_id", "score") == pytest.approx(
        dict.fromkeys(EDGE_CASE_TEXTS, 0), abs=0.1
    )
    non_toxic_df = model.without_toxic(
        docs_df.unionByName(
            make_corpus(spark, {9: generate_toxic_text(9)}), allowMissingColumns=True
        ),
        0.3,
    )
    assert (non_toxic_df.columns, collect_column(non_toxic_df, "doc_id")) == (
        docs_df.columns,
        sorted(EDGE_CASE_TEXTS),
    )
    assert model.score(empty_corpus(spark)).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(2, 0), (4, 0)], 0), ([(0, 1), (2, 1)], 1)]
)
def test_score_is_constant_when_training_labels_lack_a_class(spark, labels, score):
    constant_model = fit_toxicity_model(
        odd_corpus(spark), table(spark, LABEL_SCHEMA, labels)
    )
    assert collect_column(
        constant_model.score(make_corpus(spark, [None, generate_toxic_text(1)])),
        "score",
    ) == pytest.approx([score] * 2, abs=0.01)


def test_held_out_f1_score_on_sample_corpus(spark, sample_dir):
    result = as_dict(
        queries.toxicity_scores(spark, sample_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert len(result) == len(read_rows(sample_dir, "documents"))
    for doc_id, (held_out, score, predicted) in result.items():
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 4 == 2,
            score >= 0.3,
        ) and 0 <= score <= 1
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(sample_dir, "labels")
        if result[row["doc_id"]][0]
    }
    toxic_ids = {doc_id for doc_id in labels if labels[doc_id]}
    flagged_ids = {doc_id for doc_id in labels if result[doc_id][2]}
    assert (
        2 * len(toxic_ids & flagged_ids) / (len(toxic_ids) + len(flagged_ids)) >= 0.85
    )
