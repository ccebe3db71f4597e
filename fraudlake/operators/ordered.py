"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, which stalls a job when one user or series has
a large share of the rows. :class:`OrderedGroups` uses a plain window when no group is skewed. Otherwise
the window runs over range-partitioned splits, and each split is joined to one row summarising the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudlake.functions.values import as_column, alias_columns, null_as_zero
from fraudlake.operators.crowding import detect_skewed_groups
from fraudlake.storage import materialize

_SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class _WindowFrames:
    keys: Sequence[str]
    order: Sequence[str]

    def whole(self) -> WindowSpec:
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def before(self) -> WindowSpec:
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def after(self) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row; reversing the sort order makes it linear.
        reversed_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self.order)
        )
        return reversed_window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate computed for each row from the other rows of its group.

    ``over`` is the window function. It is applied both to the rows within a split and across the splits of
    a group, after ``summarise`` has reduced each split to one value; ``merge`` combines the two results.
    """

    value: Column
    over: Callable[[Column, _WindowFrames], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and sorted within each group, reusable across multiple scans::

    polls = OrderedGroups.of(df, ["partition_no"], ["sampled_at"])
    polls.scan(previous_offset=lag_value("committed_offset")).rows
    """

    _frames: _WindowFrames
    _whole: DataFrame
    _pieces: DataFrame | None = None
    _is_scanned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Build ordered groups, splitting any that are skewed. Skew detection triggers a Spark job.

        ``order_by`` must be unique within a group. Pass ``sized_like`` to detect skew on a cheaper DataFrame
        whose groups are at least as large, such as the same rows before deduplication.
        """
        skewed_groups = detect_skewed_groups(
            df if sized_like is None else sized_like, keys
        )
        if skewed_groups is None:
            return cls(_WindowFrames(keys, order_by), df)
        return cls(
            _WindowFrames(keys, order_by),
            df.filter(~skewed_groups.is_member),
            skewed_groups.cut(df, order_by, _SPLIT_COLUMN),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame, including the columns added so far."""
        return (
            self._whole
            if self._pieces is None
            else self._whole.unionByName(self._pieces.drop(_SPLIT_COLUMN))
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        splits_df = None if self._pieces is None else self._pieces.withColumns(columns)
        return replace(self, _whole=self._whole.withColumns(columns), _pieces=splits_df)

    def scan(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregate columns. For non-skewed groups, successive scans share one shuffle.

        A scan reads the splits of skewed groups twice, so they are materialized between scans to avoid
        doubling the work each time.
        """
        unsplit_df = self._whole.withColumns(
            {name: agg.over(agg.value, self._frames) for name, agg in columns.items()}
        )
        if self._pieces is None:
            return replace(self, _whole=unsplit_df)
        splits_df = materialize(self._pieces) if self._is_scanned else self._pieces
        return replace(
            self,
            _whole=unsplit_df,
            _pieces=self._scan_pieces(splits_df, columns),
            _is_scanned=True,
        )

    def with_run_start(self, time_col: str, starts: Column) -> OrderedGroups:
        """Add ``run_start``: the ``time_col`` of the latest row at or before this one where ``starts`` is true."""
        start_time = F.when(starts, F.col(time_col))
        return self.scan(run_start=max_before(start_time)).with_columns(
            run_start=F.coalesce(start_time, "run_start")
        )

    def _scan_pieces(
        self, splits_df: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        keys = self._frames.keys
        order_by = self._frames.order
        row_frames = _WindowFrames([*keys, _SPLIT_COLUMN], order_by)
        summary_frames = _WindowFrames(["_group"], [_SPLIT_COLUMN])
        # Wrap the keys in a struct to make the join null-safe.
        group_key = F.struct(*keys) if keys else F.lit(0)
        summary_aggs = {f"_others_{name}": agg for name, agg in columns.items()}
        summaries_df = (
            splits_df.groupBy(group_key.alias("_group"), _SPLIT_COLUMN)
            .agg(
                *alias_columns(
                    {
                        name: agg.summarise(agg.value, F.struct(*order_by))
                        for name, agg in summary_aggs.items()
                    }
                )
            )
            .withColumns(
                {
                    name: agg.over(F.col(name), summary_frames)
                    for name, agg in summary_aggs.items()
                }
            )
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_others_{name}"))
            for name, agg in columns.items()
        }
        partial_df = splits_df.withColumns(
            {name: agg.over(agg.value, row_frames) for name, agg in columns.items()}
        )
        # Safe to broadcast: one row per split and skewed group is at most ten per task, regardless of data size.
        joined_df = partial_df.withColumn("_group", group_key).join(
            F.broadcast(summaries_df), ["_group", _SPLIT_COLUMN], "left"
        )
        return joined_df.withColumns(merged_cols).select(*partial_df.columns)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over the preceding rows of the group, or 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: null_as_zero(F.sum(v).over(frames.before())),
        _sum,
        add,
    )


def sum_after(value: Column | str) -> RunningAggregate:
    """Return the sum over the following rows of the group, or 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: null_as_zero(F.sum(v).over(frames.after())),
        _sum,
        add,
    )


def count_before() -> RunningAggregate:
    """Return the number of preceding rows, which is the zero-based row number within the group."""
    return sum_before(F.lit(1))


def min_before(value: Column | str) -> RunningAggregate:
    """Return the minimum over the preceding rows of the group, or null if there is none."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: F.min(v).over(frames.before()),
        _min,
        F.least,
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over the preceding rows of the group, or null if there is none."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: F.max(v).over(frames.before()),
        _max,
        F.greatest,
    )


def group_sum(value: Column | str) -> RunningAggregate:
    """Return the sum over the entire group, or null if all values are null."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: F.sum(v).over(frames.whole()),
        _sum,
        _get_group_aggregate,
    )


def group_max(value: Column | str) -> RunningAggregate:
    """Return the maximum over the entire group, or null if all values are null."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: F.max(v).over(frames.whole()),
        _max,
        _get_group_aggregate,
    )


def lag_value(value: Column | str) -> RunningAggregate:
    """Return the previous row's value, or null for the first row. ``value`` must not be null."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: F.lag(v).over(frames.ordered()),
        F.max_by,
        F.coalesce,
    )


def lead_value(value: Column | str) -> RunningAggregate:
    """Return the next row's value, or null for the last row. ``value`` must not be null."""
    return RunningAggregate(
        as_column(value),
        lambda v, frames: F.lead(v).over(frames.ordered()),
        F.min_by,
        F.coalesce,
    )


def _sum(value: Column, _position: Column) -> Column:
    return F.sum(value)


def _min(value: Column, _position: Column) -> Column:
    return F.min(value)


def _max(value: Column, _position: Column) -> Column:
    return F.max(value)


def _get_group_aggregate(_own_piece: Column, all_pieces: Column) -> Column:
    return all_pieces
