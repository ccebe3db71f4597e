"""Test near-duplicate detection against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlake.llm.dedup import order_minhash as omh
from fraudlake.llm.dedup.components import find_connected_components
from fraudlake.llm.dedup.near import cluster_near_duplicates
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    empty_corpus,
    odd_corpus,
    generate_text,
    split_words,
)
from tests.support import as_dict, table

SIMILARITY_CONFIG = omh.SimilarityConfig()
sequences = st.lists(st.integers(0, 3), min_size=1, max_size=40)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def is_near_duplicate(left, right):
    matches = lcs_length(left, right)
    return 5 * matches >= 4 * (len(left) + len(right) - matches)


def roots_of(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(map(roots.get, edge))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def cluster_by_brute_force(texts):
    shingles = [
        [hash(window) for window in zip(*[split_words(text)[i:] for i in range(5)])]
        for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    return roots_of(
        range(len(texts)),
        [(a, b) for a, b in pairs if is_near_duplicate(shingles[a], shingles[b])],
    )


@pytest.mark.parametrize("slice_texts", [256, 2])
def test_clusters_near_threshold_match_brute_force(spark, slice_texts):
    rng = random.Random(slice_texts)
    texts = [
        replace_words(
            generate_text(n % 3, 90), *rng.sample(range(0, 90, 6), rng.randint(1, 3))
        )
        for n in range(60)
    ]
    texts += texts[:5] * 4
    expected = cluster_by_brute_force(texts)
    assert 3 < len(set(expected.values())) < 50
    assert (
        as_dict(
            cluster_near_duplicates(make_corpus(spark, texts), slice_texts=slice_texts),
            "doc_id",
            "class_id",
        )
        == expected
    )


def test_clustering_is_order_sensitive_but_ignores_case_and_whitespace(spark):
    first = generate_text("first", 200)
    second = generate_text("second", 200)
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        f"{first.upper()}\n\n{second}",
        replace_words(f"{first} {second}", 9),
    ]
    texts += [
        LONG_TEXT,
        replace_words(LONG_TEXT, 5, 60_000, 119_999),
        "a b c",
        "a b d",
        "A  b c",
    ]
    cluster_ids = as_dict(
        cluster_near_duplicates(make_corpus(spark, texts)), "doc_id", "class_id"
    )
    assert [cluster_ids[doc_id] for doc_id in range(len(texts))] == [
        0,
        1,
        0,
        0,
        4,
        4,
        6,
        7,
        6,
    ]


def test_handles_edge_case_rows(spark):
    expected = {
        **{doc_id: doc_id for doc_id in EDGE_CASE_TEXTS},
        0: -(2**63),
        1: -(2**63),
        2**63 - 1: 4,
    }
    result = as_dict(
        cluster_near_duplicates(odd_corpus(spark)), "doc_id", "class_id", "kept"
    )
    assert result == {
        doc_id: (cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    }


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(empty_corpus(spark)).isEmpty()


def test_finds_connected_components_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 90)
    edges = [
        *zip(nodes[:40], nodes[1:]),
        *[(nodes[41], leaf) for leaf in nodes[42:80]],
        *zip(nodes[80:], nodes[85:]),
    ]
    roots_df = find_connected_components(
        table(spark, "a long, b long", [*edges, *edges[:9], (600, 600)]),
        links_per_task=25,
    )
    assert as_dict(roots_df, "node", "root") == {
        n: root for n, root in roots_of(nodes, edges).items() if n != root
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    sequences,
    st.lists(
        st.tuples(st.integers(0, 39), st.lists(st.integers(0, 3), max_size=3)),
        max_size=5,
    ),
)
def test_banded_alignment_and_bitmap_prefilter_preserve_results(left, edits):
    right = [*left, 0]
    for position, replacement in edits:
        right[position : position + 1] = replacement
    pair = sorted(
        [np.array(left, np.uint64), np.array(right or [0], np.uint64)], key=len
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(omh, "_STRIP_ROWS", 3)
        assert omh.meets_similarity_threshold(
            *pair, SIMILARITY_CONFIG
        ) == is_near_duplicate(*pair)
    bitmaps = [omh.parity_bitmap(omh.occurrence_labelled(seq)) for seq in pair]
    assert list(
        omh.prefilter_pairs(np.array(list(map(len, pair))), bitmaps, SIMILARITY_CONFIG)
    ) or not is_near_duplicate(*pair)


def test_sketch_collision_rate_reflects_content_order_and_repetition():
    def compute_collision_rate(left, right):
        labelled = [
            omh.occurrence_labelled(np.array(seq, np.uint64)) for seq in (left, right)
        ]
        return np.mean(
            np.equal(
                *[
                    omh.order_minhash(seq, omh.SimilarityConfig(tables=1000))
                    for seq in labelled
                ]
            )
        )

    assert compute_collision_rate(range(900), range(100, 1000)) == pytest.approx(
        0.8**4, abs=0.05
    )
    assert compute_collision_rate(range(900), range(899, -1, -1)) == 0
    assert compute_collision_rate([1, 2, 3, 4] * 10, [1, 2, 3, 4] * 100) < 0.01
