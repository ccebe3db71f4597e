"""Tests that the approximate queries stay within their error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fraudlake.plans.sketches import estimate_active_users, build_daily_user_sketches
from fraudlake.queries import sketches, streams
from fraudlake.sources.replay import replay
from fraudlake.streaming.metrics import track_heavy_users
from tests.support import (
    START,
    as_dict,
    write_landing_file,
    read_rows,
    make_transaction,
)


def test_approx_active_users_within_error_bounds(spark, data_dir):
    user_ids = defaultdict(list)
    for row in read_rows(data_dir, "card_events"):
        if row["user_id"]:
            user_ids[row["received_at"].date(), row["country"]].append(row["user_id"])

    result = sketches.approx_active_users(spark, data_dir).collect()
    assert sorted(row.events for row in result) == sorted(map(len, user_ids.values()))
    for day, country, event_count, daily_estimate, weekly_estimate in result:
        weekly_users = [
            user
            for offset in range(7)
            for user in user_ids.get((day - timedelta(offset), country), [])
        ]
        assert event_count == len(user_ids[day, country])
        assert daily_estimate == pytest.approx(
            len(set(user_ids[day, country])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(set(weekly_users)), rel=0.05, abs=2)


def test_high_cardinality_sketch_is_compact_and_accurate(spark):
    events_df = spark.range(500_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("USA").alias("country"),
        F.lit(START).alias("received_at"),
    )
    sketches_df = build_daily_user_sketches(events_df)
    assert len(sketches_df.first().users) < 17_000
    assert estimate_active_users(sketches_df).first().weekly_users == pytest.approx(
        500_000, rel=0.05
    )


def test_approx_amount_quantiles_within_error_bounds(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_rows(data_dir, "silver_events"):
        if row["amount"] is not None and 0 < row["amount"] < math.inf:
            amounts[row["country"]].append(row["amount"])

    result = sketches.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.country: row.amounts for row in result} == {
        country: len(values) for country, values in amounts.items()
    }
    for country, count, high_value_share, *estimates in result:
        assert high_value_share == pytest.approx(
            sum(amount >= 300 for amount in amounts[country]) / count
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts[country]
            assert (
                sum(amount < estimate for amount in amounts[country])
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts[country])
                >= (quantile - 0.001) * count - 1
            )


def test_approx_heavy_users_within_error_bounds(spark, data_dir):
    rows = [row for row in read_rows(data_dir, "card_events") if row["user_id"]]
    counts = Counter((row["received_at"].date(), row["user_id"]) for row in rows)
    daily_totals = Counter(row["received_at"].date() for row in rows)

    result = streams.approx_heavy_users(spark, data_dir).collect()
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= 0.01 * daily_totals[key[0]]
    }
    for day, user, estimate, daily_total in result:
        assert daily_total == daily_totals[day]
        assert counts[day, user] >= 0.005 * daily_total
        assert abs(estimate - counts[day, user]) <= 0.0025 * daily_total


def test_heavy_hitters_are_detected_with_bounded_state(spark, tmp_path, progress):
    users = [*["hot"] * 1000, *["warm"] * 300, *["mild"] * 100, *map(str, range(1600))]
    random.Random(5).shuffle(users)
    path = write_landing_file(
        tmp_path / "rows",
        "card_events",
        [make_transaction(n, user_id=user) for n, user in enumerate(users)],
    )
    stream = replay(spark.read.parquet(path), ["ingest_id"], batches=4)

    heavy_df = track_heavy_users(
        stream, f"{tmp_path}/heavy", progress, share=0.1, capacity=20
    )
    assert as_dict(heavy_df, "user_id", "estimated_events") == pytest.approx(
        {"hot": 1000, "warm": 300}, abs=3000 / 20
    )
    assert progress.carried_rows("user_id string").before(spark, 4).count() <= 20
