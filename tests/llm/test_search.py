"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from fraudlake.llm.search.ball_tree import GREATEST, LEAST, BallTree, TopKHits
from fraudlake.llm.search.top_k import (
    TilingConfig,
    quantize_vector,
    find_top_inner_products,
)
from tests.llm.samples import with_clashing_columns
from tests.support import collect_column, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    def get_top_hits(query_id):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]

    return sorted(
        (query_id, rank, *hit)
        for query_id in query_ids
        for rank, hit in enumerate(get_top_hits(query_id), start=1)
    )


def test_matches_brute_force_with_many_shards_blocks_and_ties(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(-2, 3, (600, 4)).tolist(), start=-300
        )
    )
    vectors.update(dict.fromkeys(range(-300, 300, 3), [2, 2, -2, 0]))
    df = table(spark, VECTOR_SCHEMA, list(vectors.items()))
    tiling = TilingConfig(shard_components=200, block_components=40, leaf_vectors=4)
    result_df = find_top_inner_products(df.filter("vec_id % 20 = 0"), df, 7, tiling)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(-300, 300, 20), 7
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [2**30 + 1, 2**30],
        2: [2**30 + 1, -(2**30) - 2],
        3: [],
        4: [5],
        5: [0, 0, -1],
    }
    edge_case_rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (4, [4]),
        (6, None),
        (7, [1, None]),
        (None, [9, 9]),
    ]
    df = with_clashing_columns(table(spark, VECTOR_SCHEMA, edge_case_rows))
    assert sorted(
        map(tuple, find_top_inner_products(df, df, 20).collect())
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_scores_saturate_on_int64_overflow(spark):
    df = table(
        spark, VECTOR_SCHEMA, [(0, [2**40]), (1, [-(2**40)]), (2, [GREATEST]), (3, [3])]
    )
    assert collect_column(
        find_top_inner_products(df.filter("vec_id = 0"), df, 3), "score", "rank"
    ) == [GREATEST, 3 << 40, LEAST]


def test_empty_queries_or_vectors_return_no_rows(spark):
    non_empty_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        find_top_inner_products(non_empty_df, empty_df, 3).isEmpty()
        and find_top_inner_products(empty_df, non_empty_df, 3).isEmpty()
    )


def test_quantization_rounds_down_and_rejects_non_finite_values(spark):
    df = table(
        spark,
        "n int, x array<float>",
        list(enumerate([[0.5, -0.01], [math.nan], [math.inf], [None], None])),
    )
    assert collect_column(df.withColumn("x", quantize_vector("x", 64)), "x", "n") == [
        [32, -1],
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("shared_floor, most_scored", [(LEAST, 0.2), (10**9, 0)])
def test_ball_tree_prunes_clusters_by_local_or_shared_lower_bound(
    shared_floor, most_scored
):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-900, 900, (32, 3)), 128, axis=0) + rng.integers(
        -9, 9, (4096, 3)
    )
    queries = vectors[::100]
    top_k = TopKHits(
        -1 - np.arange(len(queries)),
        1,
        *np.tile([[shared_floor], [GREATEST]], len(queries))
    )
    tree = BallTree.from_bytes(
        BallTree.build(np.arange(4096), vectors, leaf_vectors=16).to_bytes()
    )
    assert tree.search(queries, top_k) <= most_scored * len(queries) * len(vectors)
    assert top_k.hits()["score"].tolist() == [
        s for s in (queries @ vectors.T).max(axis=1) if s >= shared_floor
    ]
