"""Near-duplicate clustering: Order MinHash generates candidate pairs, and banded alignment verifies them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fraudlake.llm.arrays import iter_text_chunks
from fraudlake.llm.corpus import select_texts, workspace
from fraudlake.llm.dedup.components import find_connected_components
from fraudlake.llm.dedup.order_minhash import (
    SimilarityConfig,
    meets_similarity_threshold,
    occurrence_labelled,
    order_minhash,
    parity_bitmap,
    prefilter_pairs,
    shingle_sequences,
)
from fraudlake.operators.joins import lookup_join
from fraudlake.storage import materialize

Batches = Iterator[pa.RecordBatch]
# A bounded subset of an LSH bucket that one task searches, as rows sorted by length.
_Tile = list[NamedTuple]
_Pairs = Iterator[tuple[int, int]]

_SKETCH_SCHEMA = (
    "doc_id long, digest binary, length int, bitmap binary, buckets array<long>"
)
_PAIR_SCHEMA = "doc_id long, other_id long"
_PAIRS_PER_BATCH = 1 << 16


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    slice_texts: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the minimum id in its near-duplicate cluster) and ``kept`` flag.

    Exact duplicates are first collapsed into one representative. The first pass verifies only a spanning forest of
    each bucket's pairs, which connects most of a cluster in linear time. The second pass is exhaustive: in buckets
    that still hold several clusters, every cross-cluster pair is either pruned by a lossless bound or aligned. Both
    passes split buckets into slices of about ``slice_texts`` texts, so there is no limit on bucket or cluster size.

    Null and empty texts form one cluster, and texts shorter than a shingle match only exact duplicates. Rows with
    a null ``doc_id`` are dropped, rows sharing a ``doc_id`` count as one document, and other columns are ignored.
    Empty input produces empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        corpus = select_texts(docs)
        sketches = materialize(
            corpus.mapInArrow(partial(_compute_sketches, likeness), _SKETCH_SCHEMA)
        )
        sketches = materialize(_with_representatives(sketches))
        members = materialize(
            _explode_shared_buckets(sketches.where(F.col("doc_id") == F.col("node")))
        )
        candidate_docs = materialize(
            corpus.join(
                sketches.join(members.select("doc_id").distinct(), "doc_id"), "doc_id"
            )
        )

        def find_edges(
            tiled: DataFrame,
            extra_cols: list[str],
            generate_pairs: Callable[[SimilarityConfig, _Tile], _Pairs],
        ) -> DataFrame:
            enriched = tiled.join(
                candidate_docs.select("doc_id", "length", "bitmap", *extra_cols),
                "doc_id",
            )
            return _verify_pairs(
                _generate_candidate_pairs(enriched, partial(generate_pairs, likeness)),
                candidate_docs,
                likeness,
            )

        roots = find_connected_components(
            find_edges(_assign_slice_tiles(members, slice_texts), [], _spanning_forest)
        )
        clustered_members = materialize(
            _with_cluster_ids(members.withColumn("node", F.col("doc_id")), roots)
        )
        cross_cluster_edges = find_edges(
            _assign_cross_cluster_tiles(clustered_members, slice_texts),
            ["buckets"],
            _cross_cluster_pairs,
        )
        roots = find_connected_components(cross_cluster_edges.union(roots))

        clusters = persist_result(
            _with_cluster_ids(sketches, roots).select("doc_id", "class_id")
        )
        return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _compute_sketches(likeness: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        labelled = list(
            map(
                occurrence_labelled,
                shingle_sequences(chunk["text"], likeness.shingle_words),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": list(map(xxh3_128_digest, labelled)),
                "length": pa.array(map(len, labelled), pa.int32()),
                "bitmap": list(map(parity_bitmap, labelled)),
                "buckets": [order_minhash(shingles, likeness) for shingles in labelled],
            }
        )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add ``node``: the minimum ``doc_id`` among texts with identical shingles, which represents them in the graph."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    joined = lookup_join(sketches, digest_groups.where(F.col("copies") > 1), ["digest"])
    return joined.withColumn("node", F.coalesce("node", "doc_id")).drop(
        "digest", "copies"
    )


def _explode_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton bucket, with the bucket size as ``population``."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("population"))
        .where(F.col("population") > 1)
    )
    return lookup_join(entries, shared_buckets, ["bucket"], "inner")


def _with_cluster_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("class_id", F.coalesce("root", "node"))
        .drop("root")
    )


def _slice_index(num_slices: Column) -> Column:
    """Hash each text to a slice, salted by bucket so that texts separated in one table can share a slice in another."""
    return F.pmod(F.xxhash64("bucket", "doc_id"), num_slices)


def _assign_slice_tiles(members: DataFrame, slice_texts: int) -> DataFrame:
    tile = F.xxhash64("bucket", _slice_index(F.ceil(F.col("population") / slice_texts)))
    return members.select("doc_id", tile.alias("tile"))


def _assign_cross_cluster_tiles(members: DataFrame, slice_texts: int) -> DataFrame:
    """Assign tiles of one or two slices that cover all of a bucket's pairs except those within its largest cluster."""
    main_cluster = F.max(F.struct("count", "class_id"))
    multi_cluster_buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            main_cluster["class_id"].alias("main_class"),
            F.ceil(main_cluster["count"] / slice_texts).alias("main_slices"),
            F.ceil((F.sum("count") - main_cluster["count"]) / slice_texts).alias(
                "other_slices"
            ),
        )
        .where(F.col("other_slices") > 0)
    )
    other_slices = F.col("other_slices")
    main_slices = F.col("main_slices")
    is_main = F.col("class_id") == F.col("main_class")
    slice_id = F.when(is_main, other_slices + _slice_index(main_slices)).otherwise(
        _slice_index(other_slices)
    )
    paired_slice_id = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_main, other_slices).otherwise(other_slices + main_slices) - 1,
        )
    )
    replicated = lookup_join(
        members, multi_cluster_buckets, ["bucket"], "inner"
    ).withColumn("opposite", paired_slice_id)
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "opposite"), F.greatest(slice_id, "opposite")
    )
    return replicated.select(
        "doc_id",
        tile.alias("tile"),
        "bucket",
        "class_id",
        slice_id.alias("slice"),
        "opposite",
    )


def _prefilter_tile_pairs(
    likeness: SimilarityConfig, tile: _Tile
) -> Iterator[tuple[int, int, int]]:
    return prefilter_pairs(
        np.array([row.length for row in tile]), [row.bitmap for row in tile], likeness
    )


def _spanning_forest(likeness: SimilarityConfig, tile: _Tile) -> _Pairs:
    """Yield a minimum spanning forest of the tile's candidate pairs, using Kruskal's algorithm."""
    labels = list(range(len(tile)))
    for _, left, right in sorted(_prefilter_tile_pairs(likeness, tile)):
        if labels[left] != labels[right]:
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
            yield tile[left].doc_id, tile[right].doc_id


def _cross_cluster_pairs(likeness: SimilarityConfig, tile: _Tile) -> _Pairs:
    """Yield candidate pairs that could merge two clusters. A pair found in several tiles is emitted by only one."""
    for _, *indices in _prefilter_tile_pairs(likeness, tile):
        left, right = map(tile.__getitem__, indices)
        if left.class_id != right.class_id and left.opposite == right.slice:
            if left.bucket == next(
                bucket
                for bucket, other_bucket in zip(left.buckets, right.buckets)
                if bucket == other_bucket
            ):
                yield left.doc_id, right.doc_id


def _generate_candidate_pairs(
    tiled: DataFrame, generate_pairs: Callable[[_Tile], _Pairs]
) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        members = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(index=False)
        )
        pairs = (
            pair
            for _, tile in groupby(members, attrgetter("tile"))
            for pair in generate_pairs(list(tile))
        )
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*pair_batch))), names=["doc_id", "other_id"]
            )

    partitioned = tiled.repartition("tile").sortWithinPartitions(
        "tile", "length", "doc_id"
    )
    return materialize(
        partitioned.mapInArrow(search_partition, _PAIR_SCHEMA).distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            sequences = [
                shingle_sequences(chunk[column], likeness.shingle_words)
                for column in ("text", "other_text")
            ]
            is_similar = [
                meets_similarity_threshold(left, right, likeness)
                for left, right in zip(*sequences)
            ]
            yield chunk.select(["doc_id", "other_id"]).filter(pa.array(is_similar))

    texts = candidate_docs.select("doc_id", "text")
    return (
        pairs.join(texts, "doc_id")
        .join(texts.toDF("other_id", "other_text"), "other_id")
        .mapInArrow(filter_similar_pairs, _PAIR_SCHEMA)
    )
