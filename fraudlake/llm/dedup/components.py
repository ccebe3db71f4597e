"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.storage import materialize


def find_connected_components(
    edge_list_df: DataFrame, links_per_task: int = 1 << 20
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration contracts every partition's edges into stars, then applies pointer jumping to redirect each edge
    to its root's root. This repeats until every node has a single root that has no parent. Edges are partitioned
    by their larger endpoint, so the edges to the root of a huge component never end up in one partition.
    """
    edges_df = materialize(edge_list_df.toDF("node", "root"))
    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    edges_df = edges_df.repartition(num_partitions)
    while True:
        stars_df = materialize(
            edges_df.mapInArrow(_contract_edges, "node long, root long")
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        next_roots_df = materialize(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        )
        redirected_df = stars_df.join(next_roots_df, "root", "left").select(
            "node", F.coalesce("next_root", "root").alias("root")
        )
        edges_df = redirected_df.repartition(num_partitions, "node")


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    endpoints_df = stars_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("links"), F.sum("is_leaf").alias("as_leaf")
    )
    return not degrees_df.filter("as_leaf > 0 AND links > 1").count()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[leaves], "root": nodes[root[leaves]]})
