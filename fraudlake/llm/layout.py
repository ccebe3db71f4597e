"""Cumulative row offsets within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.session import task_count


def with_shuffled_offsets(
    df: DataFrame, group_col: str, id_col: str, extent: Column, seed: int = 0
) -> DataFrame:
    """Add ``_position``: the sum of ``extent`` over the group's preceding rows, in a seeded pseudorandom order.

    Each group is salted by the leading bits of the sort key, so only its per-salt totals go through a single
    task. The result does not depend on the number of salts. ``df`` is read twice, so materialize it first.
    """
    salt_bits = task_count(df.sparkSession).bit_length() + 1
    sort_key = F.xxhash64(F.lit(seed), id_col)
    salted = df.withColumn("_part", F.shiftright(sort_key, 64 - salt_bits))
    totals = salted.groupBy(group_col, "_part").agg(F.sum(extent).alias("_total"))
    running_total = F.sum("_total").over(Window.partitionBy(group_col).orderBy("_part"))
    part_starts = totals.select(
        group_col, "_part", (running_total - F.col("_total")).alias("_part_start")
    )
    part_window = (
        Window.partitionBy(group_col, "_part")
        .orderBy(sort_key, id_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("_part_start") + F.sum(extent).over(part_window) - extent
    return (
        salted.join(part_starts, [group_col, "_part"])
        .withColumn("_position", position)
        .drop("_part", "_part_start")
    )
