"""Match timestamps to the intervals that contain them, without materializing the matching pairs.

A bot that repeats one amount from one account makes nearly every request match nearly every charge,
so a range join followed by a count is quadratic. An interval contains a point if and only if it starts no
later and ends no earlier, which is a 2D dominance query; see :mod:`fraudlake.operators.dominance`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.times import from_microseconds, to_microseconds
from fraudlake.operators.dominance import (
    aggregate_preceding,
    preceding_min,
    preceding_sum,
)


def match_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
) -> DataFrame:
    """For each point, add the number of intervals with the same key that contain it, and their earliest ``stamp``.

    Each point has a timestamp in ``time_col`` and a unique ID in ``id_col``. ``intervals_df`` has the keys and
    the timestamps ``opens``, ``closes`` (both inclusive) and ``stamp``. Null and NaN keys never match. The new
    columns are ``matches`` and ``first_stamp``.
    """
    interval_counts_df = (
        intervals_df.dropna(subset=list(keys))
        .filter(F.col("opens") <= F.col("closes"))
        .groupBy(
            *keys,
            F.col("opens").alias(time_col),
            (-to_microseconds("closes")).alias("_height"),
        )
        .agg(
            F.count("*").alias("_copies"),
            F.min(to_microseconds("stamp")).alias("_stamp"),
        )
    )
    # An interval has a null ID, so it sorts before any points at its start time.
    combined_df = points_df.withColumn(
        "_height", -to_microseconds(time_col)
    ).unionByName(interval_counts_df, allowMissingColumns=True)
    aggs = {"matches": preceding_sum("_copies"), "first_stamp": preceding_min("_stamp")}
    matched_df = aggregate_preceding(
        combined_df, keys, [time_col, id_col, "_height"], "_height", aggs
    )
    first_stamp = F.when(F.col("matches") > 0, from_microseconds("first_stamp"))
    return matched_df.dropna(subset=id_col).select(
        *points_df.columns, "matches", first_stamp.alias("first_stamp")
    )
