"""Cumulative histograms and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.values import null_as_zero, explode_records
from fraudlake.operators.ordered import OrderedGroups, group_sum, sum_before


def cumulative_histogram(
    df: DataFrame, value_col: str, bounds: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the values at or below each bound, including ``+Inf``, returning one row per key and bound.

    Every row also has ``<value_col>_count`` and ``<value_col>_sum``. All buckets come from one aggregation.
    """
    bucket_counts = [F.count_if(F.col(value_col) <= bound) for bound in bounds]
    totals_df = df.groupBy(*keys).agg(
        F.array(*bucket_counts, F.count(value_col)).alias("_buckets"),
        F.count(value_col).alias(f"{value_col}_count"),
        null_as_zero(F.sum(value_col)).alias(f"{value_col}_sum"),
    )
    bucket_records = [
        {"upper_bound": str(bound), "cumulative_count": F.col("_buckets")[index]}
        for index, bound in enumerate([*bounds, "+Inf"])
    ]
    return totals_df.select(
        *keys,
        explode_records(*bucket_records),
        f"{value_col}_count",
        f"{value_col}_sum",
    )


def compute_value_ranks(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and distinct value, with ``occurrences``, ``at_or_below`` and the key's ``total``.

    Uses a distributed sort, because Spark's exact percentile keeps all values of a key in one task's memory.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    ordered_groups = OrderedGroups.of(counts_df, keys, [value_col], sized_like=df)
    ranked_df = ordered_groups.scan(
        _below=sum_before("occurrences"), total=group_sum("occurrences")
    ).rows
    return ranked_df.withColumn(
        "at_or_below", F.col("_below") + F.col("occurrences")
    ).drop("_below")


def percentile_from_ranks(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of :func:`compute_value_ranks`.

    The result is the smallest value with at least ``percent`` percent of the rows at or below it.
    """
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, F.col(value_col))
    )
