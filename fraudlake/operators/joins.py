"""Joins between a large table and a derived table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.operators.ordered import OrderedGroups, max_before
from fraudlake.storage import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a lookup table with one row per key.

    The lookup is materialized first, so Spark broadcasts it only if its actual size is under
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are plain shuffles, the only plan shape
    that AQE skew join handling supports; it does not apply when a side is an unmaterialized aggregation.
    """
    return df.join(materialize(lookup_df), list(join_keys), how)


def asof_join(
    df: DataFrame, order_by: Sequence[str], changes_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the latest change at or before each row's timestamp as the struct ``output_col``, or null if there is none.

    The first column of ``changes_df`` is its timestamp; ties resolve to the greatest struct. ``order_by`` is the
    timestamp column of ``df`` followed by a non-null ID. The inputs are unioned and sorted into one timeline,
    so either can be arbitrarily large.
    """
    timeline_df = changes_df.select(
        changes_df[0].alias(order_by[0]), F.struct("*").alias("_change")
    )
    combined = OrderedGroups.of(
        df.unionByName(timeline_df, allowMissingColumns=True), [], order_by
    )
    return (
        combined.scan(**{output_col: max_before("_change")})
        .rows.filter(F.col("_change").isNull())
        .drop("_change")
    )


def anti_join_history(df: DataFrame, history_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df``, which has one row per key, whose key is not in the much larger ``history_df``.

    A plain anti join could only broadcast the history. A semi join first reduces it to the few matching keys,
    which avoids shuffling the history as long as the keys of ``df`` are small enough to broadcast.
    """
    existing_keys_df = (
        history_df.select(join_key).join(df, join_key, "left_semi").distinct()
    )
    return df.join(existing_keys_df, join_key, "left_anti").select(*df.columns)
