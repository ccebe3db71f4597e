"""Deduplicate by key, keeping the first or last row in a sort order.

These use aggregations rather than ranking windows: partial aggregation removes duplicates before the
shuffle, so even a key with billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key in sort order. Null keys group together; ``count_as`` adds the key's row count."""
    return _select_row_per_key(df, keys, order_by, F.min_by, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key in sort order. Null keys group together; ``count_as`` adds the key's row count."""
    return _select_row_per_key(df, keys, order_by, F.max_by, count_as)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*non_key_cols), F.struct(*order_by))
    deduplicated_df = df.groupBy(*keys).agg(
        selected_row.alias("_row"), F.count("*").alias("_copies")
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated_df.select(
        *output_cols, *([F.col("_copies").alias(count_as)] if count_as else [])
    )
