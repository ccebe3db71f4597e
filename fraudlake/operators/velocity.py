"""Counts and sums over a trailing time window, with a runtime independent of the number of rows per window.

Spark's ``RANGE`` frame re-aggregates the whole window for every row and processes each user in one task.
This module instead splits time into buckets (``_cell``) of one window length and emits two markers per row:
an *entry* at its timestamp and an *exit* one window later, which always falls in the next bucket. A row's
trailing window then consists of the entries before it and the exits after it within its own bucket. Each
(key, bucket) can therefore be scanned independently: hot keys are spread across buckets, no self-join is
needed, and skewed buckets are split further by :mod:`fraudlake.operators.crowding`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fraudlake.functions.times import to_microseconds, period_index
from fraudlake.functions.values import null_as_zero
from fraudlake.operators.dominance import aggregate_preceding, preceding_sum
from fraudlake.operators.ordered import (
    OrderedGroups,
    group_max,
    group_sum,
    count_before,
    sum_after,
    sum_before,
)

_USER = "user_id"
# Exits sort before entries with the same timestamp, so a row exactly one window old is excluded.
_EXIT, _ENTRY = -1, 1
# Block size as a multiple of the overlap (the trailing rows replicated from the previous block).
_BLOCK_TO_OVERLAP_RATIO = 200


def with_velocity(
    events: DataFrame,
    clock: str,
    tiebreak: Sequence[str],
    window: timedelta,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``velocity``: the user's event count in the trailing ``window``, including the current event.

    Events exactly one ``window`` old are excluded. Events with the same timestamp are ordered by ``tiebreak``.
    """
    with_ones = events.withColumn("_one", F.lit(1))
    return with_trailing_sums(
        with_ones, [_USER], clock, tiebreak, window, {"velocity": "_one"}, sized_like
    ).drop("_one")


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    clock: str,
    tiebreak: Sequence[str],
    window: timedelta,
    sum_columns: Mapping[str, str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add trailing-window sums. ``sum_columns`` maps each output column to the input column to sum.

    Integers are subtracted as they leave the window. Doubles use a second sort instead, so that a large
    value leaves no floating-point error after it expires. ``sized_like`` is a superset of ``df`` that is
    cheaper to read and is used for skew detection.
    """
    scan_aggs, totals = {}, []
    for name, source in sum_columns.items():
        value = F.col(source)
        carryover = f"_inherited_{name}"
        delta = f"_change_{name}"
        if isinstance(df.schema[source].dataType, IntegralType):
            scan_aggs[carryover], scan_aggs[delta] = group_sum(
                _when_step(_EXIT, value)
            ), sum_before(value * F.col("_step"))
        else:
            scan_aggs[carryover], scan_aggs[delta] = sum_after(
                _when_step(_EXIT, value)
            ), sum_before(_when_step(_ENTRY, value))
        totals.append(
            (null_as_zero(carryover) + F.col(delta) + null_as_zero(value)).alias(name)
        )

    markers = _build_window_markers(
        df, [*keys, *tiebreak, *sum_columns.values()], clock, window
    )
    skew_probe = (
        None
        if sized_like is None
        else _build_window_markers(sized_like.select(*keys, clock), keys, clock, window)
    )
    buckets = OrderedGroups.of(
        markers, ["_cell", *keys], ["_at", "_step", *tiebreak], skew_probe
    )
    return _filter_entry_markers(buckets.scan(**scan_aggs).rows).select(
        *df.columns, *totals
    )


def with_velocity_on_arrival(
    events: DataFrame, clock: str, arrival: Sequence[str], window: timedelta
) -> DataFrame:
    """Add ``velocity`` by ``clock``, counting only the events received as of each event's arrival."""
    bucket_keys = ["_cell", _USER]
    markers = _build_window_markers(events, [_USER, *arrival], clock, window)
    by_arrival = OrderedGroups.of(markers, bucket_keys, arrival).scan(
        _inherited=sum_before(_when_step(_EXIT, F.lit(1))),
        _has_entries=group_max(F.col("_step") == _ENTRY),
    )
    active_markers = by_arrival.rows.filter("_has_entries").withColumn(
        "_at", to_microseconds("_at")
    )
    with_deltas = aggregate_preceding(
        active_markers,
        bucket_keys,
        arrival,
        "_at",
        {"_change": preceding_sum("_step")},
        sized_like=markers,
    )
    return _filter_entry_markers(with_deltas).select(
        *events.columns, (F.col("_inherited") + F.col("_change") + 1).alias("velocity")
    )


def with_lag_intervals(
    events: DataFrame, clock: str, tiebreak: Sequence[str], offsets: Sequence[int]
) -> DataFrame:
    """Add ``span_<n>`` for each offset: the time since the user's n-th previous event, or null if there is none.

    Velocity exceeds n if and only if that interval is shorter than the window, so the same intervals work
    for any window length. Lags are computed in fixed-size blocks to bound partition size for high-volume users.
    """
    numbered = (
        OrderedGroups.of(events, [_USER], [clock, *tiebreak])
        .scan(_number=count_before())
        .rows
    )
    overlap = max(*offsets, 1)
    current_block, next_block = (
        F.floor((F.col("_number") + n) / (overlap * _BLOCK_TO_OVERLAP_RATIO))
        for n in (0, overlap)
    )
    block_window = Window.partitionBy(_USER, "_block").orderBy("_number")
    return (
        numbered.withColumn("_block", F.explode(F.sequence(current_block, next_block)))
        .withColumns(
            {
                f"span_{n}": F.col(clock) - F.lag(clock, n).over(block_window)
                for n in offsets
            }
        )
        .filter(F.col("_block") == current_block)
        .drop("_number", "_block")
    )


def _build_window_markers(
    df: DataFrame, exit_columns: Sequence[str], clock: str, window: timedelta
) -> DataFrame:
    """Emit an entry and an exit marker per row. Exits populate only ``exit_columns`` to reduce shuffle size."""
    markers = df.withColumn("_step", F.explode(F.lit([_EXIT, _ENTRY])))
    is_entry = F.col("_step") == _ENTRY
    marker_time = F.when(is_entry, F.col(clock)).otherwise(F.col(clock) + F.lit(window))
    entry_only = {
        name: F.when(is_entry, F.col(name))
        for name in df.columns
        if name not in exit_columns
    }
    return markers.withColumns({"_at": marker_time, **entry_only}).withColumn(
        "_cell", period_index("_at", window)
    )


def _when_step(step: int, value: Column) -> Column:
    return F.when(F.col("_step") == step, value)


def _filter_entry_markers(markers: DataFrame) -> DataFrame:
    return markers.filter(F.col("_step") == _ENTRY)
