"""Detect skewed groups that are too large for one task, and range-partition them into splits.

Order-dependent operations cannot use random salting. Instead, each split is a contiguous range of the
group's sort order, so a row needs only one summary row from each of the other splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.session import task_count
from fraudlake.storage import materialize

# Groups with fewer rows than this setting are not worth splitting.
SKEWED_GROUP_ROWS_KEY = "spark.fraudlake.crowdedGroupRows"
_DEFAULT_SKEWED_GROUP_ROWS = 100_000
# Expected number of sampled rows for a group at that threshold, which estimates its size to about 10%.
_TARGET_SAMPLE_HITS = 100
_MIN_SPLITS_PER_GROUP = 4


@dataclass(frozen=True)
class SkewedGroups:
    """The skewed groups of a DataFrame: a predicate that matches their rows, and their total number of splits."""

    keys: Sequence[str]
    is_member: Column
    pieces: int

    def cut(self, df: DataFrame, order_by: Sequence[str], split_col: str) -> DataFrame:
        """Range-partition the skewed rows, adding a ``split_col`` ID that increases with ``order_by`` in each group."""
        partitioned_df = df.filter(self.is_member).repartitionByRange(
            self.pieces, *self.keys, *order_by
        )
        # Each job resamples the range boundaries, so materialize to keep split IDs stable across reads.
        return materialize(partitioned_df.withColumn(split_col, F.spark_partition_id()))


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups | None:
    """Return the groups with at least half the average row count per task, or None if there are none.

    Sizes are estimated from a sample, which is safe because they only choose between two exact plans.
    The threshold allows at most two skewed groups, and eight splits, per task.
    """
    spark = df.sparkSession
    num_tasks = task_count(df.sparkSession)
    if not keys:
        return SkewedGroups(keys, F.lit(True), num_tasks)
    min_rows = int(
        spark.conf.get(SKEWED_GROUP_ROWS_KEY, str(_DEFAULT_SKEWED_GROUP_ROWS))
    )
    fraction = min(1.0, _TARGET_SAMPLE_HITS / min_rows)
    sample_df = df.sample(fraction, seed=0).select(F.xxhash64(*keys).alias("group"))
    group_sizes = dict(
        sample_df.rollup("group")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * num_tasks + 1)
    )
    threshold = max(min_rows * fraction, group_sizes.pop(None, 0) / (2 * num_tasks))
    skewed_sizes = {
        key_hash: size for key_hash, size in group_sizes.items() if size >= threshold
    }
    if not skewed_sizes:
        return None
    num_splits = math.ceil(
        _MIN_SPLITS_PER_GROUP * sum(skewed_sizes.values()) / threshold
    )
    return SkewedGroups(keys, F.xxhash64(*keys).isin(*skewed_sizes), num_splits)
