"""Distributed exact top-k inner product search over integer vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.values import is_finite
from fraudlake.llm.corpus import deduplicate_by_key, workspace
from fraudlake.llm.search.ball_tree import GREATEST, LEAST, BallTree, TopKHits
from fraudlake.sources.tables import create_empty_df
from fraudlake.storage import materialize

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class TilingConfig:
    """Partition sizes for the search. Each task searches one shard of vectors for one block of queries.

    Shards and blocks are sized in components, so a task's memory does not depend on the dimension.
    """

    shard_components: int = 1 << 22
    block_components: int = 1 << 19
    leaf_vectors: int = 256


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Returns null if any component is null or not finite."""
    return F.when(
        F.forall(vector, is_finite),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. The vectors are hash-partitioned into shards, and each
    shard is indexed once with a ball tree. Shards are searched in waves of increasing size. Each query's current
    ``k``-th score is passed to the next wave, whose shards use it to prune from the root and return only better hits.

    Ties go to the smaller ``vec_id``, and self-matches are excluded. Rows with a null id, vector or component are
    dropped, the rest are deduplicated by id, and short vectors are zero-padded. Scores saturate at the 64-bit
    limits. Extra columns are ignored, and empty input gives an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = vectors.sparkSession
    queries = _clean_vectors(queries)
    vectors = _clean_vectors(vectors)
    (n_queries, query_dim), (n_vectors, vector_dim) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(vectors)
    dim = max(query_dim, vector_dim)
    n_blocks = max(1, math.ceil(n_queries * dim / tiling.block_components))
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_vectors // tiling.leaf_vectors
    )
    n_shards = max(1, parallelism, math.ceil(n_vectors * dim / tiling.shard_components))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(),
            _to_padded_matrix(shard["vector"], dim),
            tiling.leaf_vectors,
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_tile(block: pa.Table, trees: pa.Table) -> pa.Table:
        floors = (
            block["floor_score"].fill_null(LEAST).to_numpy(),
            block["floor_id"].fill_null(GREATEST).to_numpy(),
        )
        top_hits = TopKHits(block["query_id"].to_numpy(), k, *floors)
        if len(block) and len(trees):
            BallTree.from_bytes(trees["tree"][0].as_py()).search(
                _to_padded_matrix(block["vector"], dim), top_hits
            )
        return pa.table(top_hits.hits())

    with workspace(spark) as materialize_result:
        sharded = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        )
        index = materialize(
            sharded.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary")
        )
        query_blocks = queries.toDF("query_id", "vector").withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )
        top_k, end_shard = _select_top_k(create_empty_df(spark, _HIT_SCHEMA), k), 0
        while end_shard < n_shards:
            start_shard, end_shard = end_shard, min(
                n_shards, max(1, end_shard * _WAVE_GROWTH)
            )
            floors = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id", "score floor_score", "vec_id floor_id"
            )
            wave_queries = query_blocks.join(floors, "query_id", "left").withColumn(
                "shard", _explode_range(start_shard, end_shard)
            )
            wave_trees = index.filter(
                F.col("shard").between(start_shard, end_shard - 1)
            ).withColumn("block", _explode_range(0, n_blocks))
            tiles = wave_queries.groupBy("shard", "block").cogroup(
                wave_trees.groupBy("shard", "block")
            )
            materialize_fn = (
                materialize_result if end_shard == n_shards else materialize
            )
            top_k = materialize_fn(
                _select_top_k(
                    tiles.applyInArrow(search_tile, _HIT_SCHEMA).unionByName(
                        top_k.drop("rank")
                    ),
                    k,
                )
            )
        return top_k


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return deduplicate_by_key(
        typed.filter(F.forall("vector", lambda x: x.isNotNull())),
        "vec_id",
        greatest="vector",
    )


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    )


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("long"), F.lit(stop - 1)))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix, using the smallest dtype that fits their values."""
    components = pc.list_flatten(vectors).to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    dtype = np.min_scalar_type(
        min(components.min(initial=0), ~components.max(initial=0))
    )
    matrix = np.zeros((len(sizes), dim), dtype)
    matrix[np.arange(dim) < sizes[:, None]] = components
    return matrix
