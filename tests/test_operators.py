"""Tests for shared operators against brute-force results, with and without splitting skewed groups."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fraudlake.operators import ordered, velocity
from fraudlake.operators.crowding import SKEWED_GROUP_ROWS_KEY, detect_skewed_groups
from fraudlake.operators.dedup import first_per_key, last_per_key
from fraudlake.operators.dominance import (
    aggregate_preceding,
    preceding_min,
    preceding_sum,
)
from fraudlake.operators.intervals import match_intervals
from fraudlake.session import session_settings
from tests.support import as_dict, at, collect_column, table

WINDOW = timedelta(minutes=10)
EVENT_SCHEMA = "id bigint, user_id string, ts timestamp_ntz, value bigint"


@pytest.fixture(scope="module")
def events():
    """Return events with IDs in arrival order.

    One user and the null user are hot keys, and many timestamps are tied or exactly one window apart.
    """
    rng = random.Random(3)
    return [
        (
            event_id,
            rng.choice(["hot", "hot", "hot", None, None, f"u{rng.randrange(9)}"]),
            at(rng.randrange(24), microseconds=rng.choice([0, 0, 0, 1])),
            rng.choice([None, rng.randint(-9, 99), rng.randint(-9, 99)]),
        )
        for event_id in range(400)
    ]


def in_window(event, other, window=WINDOW):
    return other[1] == event[1] and event[2] - window < other[2] <= event[2]


def test_running_aggregates(spark, either_plan, events):
    groups = ordered.OrderedGroups.of(
        table(spark, EVENT_SCHEMA, events), ["user_id"], ["ts", "id"]
    ).scan(
        place=ordered.count_before(),
        before=ordered.sum_before("value"),
        after=ordered.sum_after("value"),
        record=ordered.max_before("value"),
        total=ordered.group_sum("value"),
        greatest=ordered.group_max("value"),
        last=ordered.lag_value("id"),
        next=ordered.lead_value("id"),
    )
    expected = {}
    for user in {row[1] for row in events}:
        rows = sorted(
            (row for row in events if row[1] == user), key=lambda row: (row[2], row[0])
        )
        ids = [None, *[row[0] for row in rows], None]
        run_start = None
        for index, row in enumerate(rows):
            preceding, following, group_values = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (rows[:index], rows[index + 1 :], rows)
            )
            run_start = row[2] if index % 50 == 1 else run_start
            running_aggs = (
                index,
                sum(preceding),
                sum(following),
                max(preceding, default=None),
            )
            group_aggs = (
                sum(group_values) if group_values else None,
                max(group_values, default=None),
            )
            expected[row[0]] = (
                *running_aggs,
                *group_aggs,
                ids[index],
                ids[index + 2],
                run_start,
            )

    result_df = groups.with_run_start("ts", F.col("place") % 50 == 1).rows
    assert as_dict(result_df, "id", *result_df.columns[4:]) == expected


def test_velocity(spark, either_plan, events):
    velocity_df = velocity.with_velocity(
        table(spark, EVENT_SCHEMA, events), "ts", ["id"], WINDOW
    )
    assert as_dict(velocity_df, "id", "velocity") == {
        event[0]: sum(
            in_window(event, other) and (other[2], other[0]) <= (event[2], event[0])
            for other in events
        )
        for event in events
    }


def test_velocity_at_window_boundaries(spark):
    timestamps = [at(0), at(0, microseconds=1), at(10), at(10), at(30)]
    df = table(
        spark,
        EVENT_SCHEMA,
        [(event_id, "u", ts, 0) for event_id, ts in enumerate(timestamps)],
    )
    assert collect_column(
        velocity.with_velocity(df, "ts", ["id"], WINDOW), "velocity", "id"
    ) == [1, 2, 2, 3, 1]


def test_velocity_on_arrival(spark, either_plan, events):
    velocity_df = velocity.with_velocity_on_arrival(
        table(spark, EVENT_SCHEMA, events), "ts", ["id"], WINDOW
    )
    assert as_dict(velocity_df, "id", "velocity") == {
        event[0]: sum(in_window(event, other) for other in events[: event[0] + 1])
        for event in events
    }


def test_trailing_sums(spark, either_plan, events):
    df = table(spark, EVENT_SCHEMA, events)
    sums_df = velocity.with_trailing_sums(
        df, ["user_id"], "ts", ["id"], WINDOW, {"total": "value"}
    )
    assert as_dict(sums_df, "id", "total") == {
        event[0]: sum(
            o[3] or 0
            for o in events
            if in_window(event, o) and (o[2], o[0]) <= (event[2], event[0])
        )
        for event in events
    }


def test_trailing_sum_keeps_precision_after_large_amount_leaves_window(spark):
    df = table(
        spark,
        "ts timestamp_ntz, amount double",
        [(at(1), 1e30), (at(9), 0.25), (at(12), 0.5)],
    )
    sums_df = velocity.with_trailing_sums(df, [], "ts", [], WINDOW, {"total": "amount"})
    assert collect_column(sums_df, "total", "ts") == [1e30, 1e30, 0.75]


def test_lag_intervals_cross_block_boundaries(spark, either_plan):
    rows = [(event_id, "hot", at(seconds=event_id**2), 0) for event_id in range(1500)]
    intervals_df = velocity.with_lag_intervals(
        table(spark, EVENT_SCHEMA, rows), "ts", ["id"], [0, 3]
    )
    assert as_dict(intervals_df, "id", "span_0", "span_3") == {
        event_id: (timedelta(), ts - rows[event_id - 3][2] if event_id >= 3 else None)
        for event_id, _, ts, _ in rows
    }


def test_aggregate_preceding_respects_both_orderings(spark, either_plan, events):
    df = table(spark, EVENT_SCHEMA, events).withColumn(
        "height", F.col("id") * 7 % 23 - 11
    )
    aggregates = {"total": preceding_sum("value"), "least": preceding_min("value")}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = as_dict(
            aggregate_preceding(df, ["user_id"], ["id"], "height", aggregates),
            "id",
            *aggregates,
        )

    expected = {}
    for event_id, user, _, _ in events:
        preceding = [
            o[3]
            for o in events[:event_id]
            if o[1] == user and o[0] * 7 % 23 <= event_id * 7 % 23
        ]
        values = [value for value in preceding if value is not None]
        expected[event_id] = (sum(values), min(values, default=2**63 - 1))
    assert result == expected


def test_points_match_containing_intervals(spark, either_plan, events):
    rng = random.Random(4)
    intervals = [
        (user, ts, ts + timedelta(minutes=rng.randint(-1, 6)), at(rng.randrange(999)))
        for _, user, ts, _ in events
    ]
    intervals_df = table(
        spark,
        "user_id string, opens timestamp_ntz, closes timestamp_ntz, stamp timestamp_ntz",
        intervals,
    )
    matched_df = match_intervals(
        table(spark, EVENT_SCHEMA, events), intervals_df, ["user_id"], "ts", "id"
    )

    expected = {}
    for event_id, user, ts, _ in events:
        timestamps = [
            timestamp
            for key, start, end, timestamp in intervals
            if user and key == user and start <= ts <= end
        ]
        expected[event_id] = (len(timestamps), min(timestamps, default=None))
    assert as_dict(matched_df, "id", "matches", "first_stamp") == expected


def test_only_skewed_groups_are_split(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )
    assert detect_skewed_groups(df, ["key"]) is None
    with session_settings(spark, {SKEWED_GROUP_ROWS_KEY: "2000"}):
        split_df = detect_skewed_groups(df, ["key"]).cut(df, ["id"], "piece")
    split_sizes = collect_column(split_df.groupBy("piece").count(), "count")
    assert sum(split_sizes) == 10_000
    assert max(split_sizes) < 1000


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [("a", 2, None), ("a", 1, "x"), (None, 1, "y"), (None, 3, "z")]
    df = table(spark, "key string, n int, text string", rows)
    first_df = first_per_key(df, ["key"], ["n"], count_as="copies")
    assert as_dict(first_df, "key", "text", "copies") == {"a": ("x", 2), None: ("y", 2)}
    assert as_dict(last_per_key(df, ["key"], ["n"]), "key", "text") == {
        "a": None,
        None: "z",
    }
