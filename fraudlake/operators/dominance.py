"""2D dominance aggregation: for each row, aggregate the rows of its group that precede it in two sort orders.

An example condition is "earlier arrival time and no later event time". A window supports only one sort
order, and a self-join produces every pair, which is quadratic for a burst. This runs in O(n log n):

* Within a task, rows are ranked by the first order and swept in the second. Any two ranks have exactly
  one most significant differing bit, so one sweep per bit counts every earlier row once.
* A skewed group is range-partitioned into bands by the first order and into strips by the second. A row's
  predecessors are then in its own band (B), in the earlier bands of its own strip (S), or in whole
  tiles (T), which are pre-aggregated::

      strip 2   S S B      the row is in this tile
      strip 1   T T B
      strip 0   T T B
         band   0 1 2
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.crowding import detect_skewed_groups
from fraudlake.operators.joins import lookup_join

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A group's tile totals are processed in one task, so cap the number of bands and the number of strips.
_MAX_GRID_SIDE = 2_000


@dataclass(frozen=True)
class DominanceAggregate:
    """An aggregate over an integer column, with its Spark and NumPy implementations. Nulls are ignored."""

    source: str
    neutral: int
    aggregate: Callable[[str], Column]
    running: str
    combine: np.ufunc


def preceding_sum(source_col: str) -> DominanceAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return DominanceAggregate(source_col, 0, F.sum, "cumsum", np.add)


def preceding_min(source_col: str) -> DominanceAggregate:
    """Return the minimum over the preceding rows, or the maximum ``bigint`` if there are none."""
    return DominanceAggregate(
        source_col, np.iinfo(np.int64).max, F.min, "cummin", np.minimum
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sweep_col: str,
    aggs: Mapping[str, DominanceAggregate],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a column per aggregate, over the group's rows earlier in ``order_by`` and no greater in ``sweep_col``.

    ``order_by`` must be unique within a group, and ``sweep_col`` must be a non-null ``bigint``. Pass
    ``sized_like`` to detect skew on a cheaper DataFrame with the same groups.
    """
    initial_values = {
        name: F.lit(agg.neutral).cast("bigint") for name, agg in aggs.items()
    }
    value_cols = {
        f"_value_{name}": F.coalesce(agg.source, initial_values[name])
        for name, agg in aggs.items()
    }
    prepared_df = df.withColumns({**value_cols, **initial_values})

    skewed_groups = detect_skewed_groups(df if sized_like is None else sized_like, keys)
    if skewed_groups is None:
        return _aggregate_in_tasks(prepared_df, keys, order_by, sweep_col, aggs).drop(
            *value_cols
        )

    skewed_groups = replace(
        skewed_groups, pieces=min(skewed_groups.pieces, _MAX_GRID_SIDE)
    )
    grid_df = skewed_groups.cut(
        skewed_groups.cut(prepared_df, order_by, "_band"),
        [sweep_col, *order_by],
        "_strip",
    )
    partial_df = _aggregate_preceding_tiles(grid_df, keys, aggs)
    partial_df = _aggregate_in_tasks(
        partial_df, [*keys, "_strip"], ["_band"], sweep_col, aggs
    )
    partial_df = prepared_df.where(~skewed_groups.is_member).unionByName(
        partial_df, allowMissingColumns=True
    )
    return _aggregate_in_tasks(
        partial_df, [*keys, "_band"], order_by, sweep_col, aggs
    ).select(*df.columns, *aggs)


def _aggregate_preceding_tiles(
    grid_df: DataFrame, keys: Sequence[str], aggs: Mapping[str, DominanceAggregate]
) -> DataFrame:
    """Initialise each row's aggregates from the tiles in both an earlier band and an earlier strip."""
    tile_keys = [*keys, "_band", "_strip"]
    totals_df = grid_df.groupBy(*tile_keys, *aggs).agg(
        *[
            agg.aggregate(f"_value_{name}").alias(f"_value_{name}")
            for name, agg in aggs.items()
        ]
    )
    # The sweep value decreases as the band increases, which excludes earlier tiles in the same strip.
    totals_df = totals_df.withColumn(
        "_height", F.col("_strip").cast("bigint") * _MAX_GRID_SIDE - F.col("_band")
    )
    preceding_df = _aggregate_in_tasks(totals_df, keys, ["_band"], "_height", aggs)
    lookup_df = preceding_df.select(F.struct(*tile_keys).alias("_tile"), *aggs)
    return lookup_join(
        grid_df.drop(*aggs).withColumn("_tile", F.struct(*tile_keys)),
        lookup_df,
        ["_tile"],
    ).drop("_tile")


def _aggregate_in_tasks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sweep_col: str,
    aggs: Mapping[str, DominanceAggregate],
) -> DataFrame:
    """Accumulate preceding rows into each aggregate column, holding one complete group in memory at a time."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            for name, result in _aggregate_groups(table, sweep_col, aggs).items():
                table = table.set_column(
                    table.schema.get_field_index(name), name, pa.array(result)
                )
            yield from table.drop_columns(["_rank", "_is_first"]).to_batches()

    # The window also sorts each partition, so groups are contiguous and `_is_first` marks their boundaries.
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rank_cols = {
        "_rank": F.dense_rank().over(window) - 1,
        "_is_first": F.row_number().over(window) == 1,
    }
    return df.withColumns(rank_cols).mapInArrow(aggregate_batches, df.schema)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a partition's sorted rows so that no group spans two batches."""
    pending = []
    for batch in batches:
        group_starts = np.flatnonzero(batch["_is_first"].to_numpy(zero_copy_only=False))
        if pending and len(group_starts):
            yield pa.Table.from_batches([*pending, batch[: group_starts[-1]]])
            pending, batch = [], batch[group_starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _aggregate_groups(
    table: pa.Table, sweep_col: str, aggs: Mapping[str, DominanceAggregate]
) -> dict[str, np.ndarray]:
    sweep_order = np.argsort(table[sweep_col].to_numpy(), kind="stable")
    rank = table["_rank"].to_numpy()
    # Pack the group ID above the rank bits so that rows of different groups never share a prefix.
    packed_rank = (np.cumsum(table["_is_first"].to_numpy()) << 32 | rank)[sweep_order]
    results = {}
    for name, agg in aggs.items():
        values = table[f"_value_{name}"].to_numpy()[sweep_order]
        result = table[name].to_numpy().copy()
        for bit in range(int(rank.max()).bit_length()):
            is_later = (packed_rank >> bit & 1).astype(bool)
            earlier_values = pd.Series(np.where(is_later, agg.neutral, values))
            cumulative = (
                earlier_values.groupby(packed_rank >> (bit + 1), sort=False)
                .transform(agg.running)
                .to_numpy()
            )
            later_indices = sweep_order[is_later]
            result[later_indices] = agg.combine(
                result[later_indices], cumulative[is_later]
            )
        results[name] = result
    return results
