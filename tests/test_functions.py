"""Boundary-value tests for business rules and time functions."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fraudlake.functions import times
from fraudlake.functions.features import SERVING_PROFILE, TRAINING_PROFILE
from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import (
    FraudRule,
    linear_risk_score,
    build_scoring_response,
)
from fraudlake.functions.values import alias_columns
from tests.support import collect_column, table, make_transaction


def evaluate_columns(spark, schema, rows, *columns):
    return [tuple(row) for row in table(spark, schema, rows).select(*columns).collect()]


def test_only_velocity_above_threshold_raises_alert(spark):
    rows = [(100.0, 5), (9000.0, 5), (None, 1), (1.0, 6)]
    assert evaluate_columns(
        spark,
        "amount double, velocity bigint",
        rows,
        *alias_columns(FraudRule().verdict()),
    ) == [
        (0.1, "Amount-based scoring", False),
        (0.5, "Amount-based scoring", False),
        (0.0, "Amount-based scoring", False),
        (0.9, "High velocity: 6 transactions in 10m", True),
    ]


def test_window_and_thresholds_are_configurable(spark):
    rule = FraudRule(window_minutes=60, velocity_threshold=1, alert_threshold=0.5)
    assert evaluate_columns(
        spark,
        "amount double, velocity bigint",
        [(500.0, 1), (1.0, 2)],
        *alias_columns(rule.verdict()),
    ) == [
        (0.5, "Amount-based scoring", True),
        (0.9, "High velocity: 2 transactions in 60m", True),
    ]
    with pytest.raises(ValueError, match="positive"):
        FraudRule(window_minutes=0)


def test_linear_score_is_unbounded_and_treats_null_and_nan_as_zero(spark):
    rows = [(5000.0, 10), (-1000.0, None), (math.nan, 5), (None, None)]
    scores = evaluate_columns(
        spark, "amount double, velocity_10min int", rows, linear_risk_score()
    )
    assert scores == [(3.5,), (-0.5,), (0.5,), (0.0,)]


def test_decision_uses_unrounded_score(spark):
    assert evaluate_columns(
        spark,
        "p double",
        [(0.79999,), (0.8,), (None,)],
        *alias_columns(build_scoring_response("p")),
    ) == [
        (0.8, "LOW", "ALLOW"),
        (0.8, "HIGH", "BLOCK"),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    "profile, expected",
    [
        (TRAINING_PROFILE, [(0.3, 0), (0.2, 1), (0.1, 0), (0.2, 0)]),
        (SERVING_PROFILE, [(0.8, 0), (0.3, 1), (0.5, 1), (0.5, 1)]),
    ],
)
def test_risk_profiles_match_exactly_or_fall_back_to_defaults(spark, profile, expected):
    rows = [("mobile", "USA"), ("web", "Russia"), ("desktop", "usa"), (None, None)]
    assert (
        evaluate_columns(
            spark,
            "device_type string, country string",
            rows,
            *alias_columns(profile.features()),
        )
        == expected
    )


def test_allowed_devices_and_country_lengths_are_configurable(spark):
    events_df = table(
        spark,
        "card_events",
        [
            make_transaction(1),
            make_transaction(2, device_type="desktop", country="India"),
        ],
    )
    custom_rules = EventRules(
        devices=("desktop",), min_country_length=4, max_country_length=None
    )
    validated_df = events_df.withColumns(
        {
            "default": EventRules().failed_fields(),
            "relaxed": custom_rules.failed_fields(),
        }
    )
    assert collect_column(validated_df, "default", "ingest_id") == [
        "",
        "device_type,country",
    ]
    assert collect_column(validated_df, "relaxed", "ingest_id") == [
        "device_type,country",
        "",
    ]


def test_parse_event_time_normalises_to_utc(spark):
    texts = [
        "2026-03-08",
        "2026-03-08T02:30:00",
        "2026-03-08 23:59:59.999999Z",
        "2026-01-01T00:10:00.5+05:30",
        "2025-12-31T23:50:00-00:30",
        "1582-10-10T00:00:00",
    ]

    def to_utc_row(text):
        ts = datetime.fromisoformat(text)
        return (ts.replace(tzinfo=None) - (ts.utcoffset() or timedelta()),)

    parsed = evaluate_columns(
        spark, "t string", [(text,) for text in texts], times.parse_event_time("t")
    )
    assert parsed == list(map(to_utc_row, texts))


def test_parse_event_time_returns_null_for_invalid_timestamps(spark):
    texts = [
        "",
        "2026",
        "2026-1-5",
        "2026-02-30",
        " 2026-01-05",
        "2026-01-05Z",
        "2026-01-05T10:00",
        "now",
        None,
    ]
    texts += [
        f"2026-01-05T{time_part}"
        for time_part in ("24:00:00", "10:00:60", "10:00:00.", "10:00:00+24:00")
    ]
    assert set(
        evaluate_columns(
            spark, "t string", [(text,) for text in texts], times.parse_event_time("t")
        )
    ) == {(None,)}


def test_timestamp_conversions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 4, 19, 12, 0, 0, 120),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    conversions = [
        times.format_iso_timestamp("t"),
        times.truncate_to_hour("t"),
        F.unix_seconds(times.ntz_to_timestamp("t")),
        times.timestamp_to_ntz(times.ntz_to_timestamp("t")),
        F.concat_ws("/", *times.date_partition_columns("t").values()),
    ]
    assert evaluate_columns(
        spark, "t timestamp_ntz", [(ts,) for ts in timestamps], *conversions
    ) == [
        (
            ts.isoformat(),
            ts.replace(minute=0, second=0, microsecond=0),
            math.floor(ts.replace(tzinfo=timezone.utc).timestamp()),
            ts,
            f"{ts:%Y/%m/%d}",
        )
        for ts in timestamps
    ]
