"""Reports for fraud analysts on the alerts that the velocity rule raises."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import FraudRule
from fraudlake.functions.times import period_index
from fraudlake.functions.values import is_true, null_as_zero, explode_records
from fraudlake.operators.dedup import first_per_key
from fraudlake.operators.joins import lookup_join
from fraudlake.operators.ordered import OrderedGroups, max_before
from fraudlake.operators.velocity import with_lag_intervals, with_trailing_sums
from fraudlake.plans.transactions import ARRIVAL_ORDER, score_transactions
from fraudlake.storage import materialize


def detect_velocity_alerts(
    transactions: DataFrame, rule: FraudRule = FraudRule()
) -> DataFrame:
    """Return the valid transactions whose event-time velocity exceeds the rule's threshold."""
    return score_transactions(transactions, rule).filter(rule.is_burst())


def sessionize_alerts(
    alerts: DataFrame, session_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Group each user's alerts into incidents that end after ``session_gap`` without an alert.

    Alerts in the same period of that length always belong to the same incident, so they are pre-aggregated
    by period. This reduces even high-volume users to one row per period and country.
    """
    periods = alerts.groupBy(
        "user_id", period_index("event_ts", session_gap).alias("period"), "country"
    ).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count("*").alias("alerts"),
        F.sum("amount").alias("total_amount"),
        F.max("velocity").alias("peak_velocity"),
    )
    is_same_session = F.col("started_at") < F.col("last_alert") + F.lit(session_gap)
    return (
        OrderedGroups.of(materialize(periods), ["user_id"], ["started_at", "country"])
        .scan(last_alert=max_before("ended_at"))
        .with_run_start("started_at", starts=~is_true(is_same_session))
        .rows.groupBy("user_id", F.col("run_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
            F.sum("total_amount").alias("total_amount"),
            F.max("peak_velocity").alias("peak_velocity"),
            F.count_distinct("country").alias("countries"),
        )
    )


def build_review_queue(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` users by alert count per country. Each task applies the limit before the shuffle."""
    per_user = alerts.groupBy("country", "user_id").agg(
        F.count("*").alias("alerts"),
        F.sum("amount").alias("alerted_amount"),
        F.max("event_ts").alias("last_alert_at"),
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("alerts"), "user_id")
    )
    ranked = per_user.select(
        "country",
        rank.alias("place"),
        "user_id",
        "alerts",
        "alerted_amount",
        "last_alert_at",
    )
    return ranked.filter(F.col("place") <= top_n)


def classify_redelivery_alerts(
    transactions: DataFrame, rule: FraudRule = FraudRule()
) -> DataFrame:
    """Classify each alert as ``genuine``, ``inflated`` (caused by duplicates) or ``repeat`` (itself a duplicate)."""
    valid = transactions.filter(EventRules().is_valid())
    first_deliveries = first_per_key(
        valid.select("event_id", *ARRIVAL_ORDER),
        ["event_id"],
        ARRIVAL_ORDER,
        count_as="copies",
    )
    redelivered = first_deliveries.filter(F.col("copies") > 1).select(
        "event_id", F.col("ingest_id").alias("first_id")
    )
    is_duplicate = is_true(F.col("ingest_id") != F.col("first_id"))
    deliveries = lookup_join(valid, redelivered, ["event_id"]).select(
        "ingest_id",
        "user_id",
        "event_ts",
        F.lit(1).alias("deliveries"),
        (~is_duplicate).cast("int").alias("originals"),
    )
    sum_columns = {"velocity": "deliveries", "clean_velocity": "originals"}
    velocities = with_trailing_sums(
        deliveries,
        ["user_id"],
        "event_ts",
        ["ingest_id"],
        rule.window,
        sum_columns,
        transactions,
    )

    clean_velocity = F.when(F.col("originals") == 1, F.col("clean_velocity"))
    verdict = (
        F.when(clean_velocity.isNull(), "repeat")
        .when(rule.is_burst(clean_velocity), "genuine")
        .otherwise("inflated")
    )
    alerts = velocities.filter(rule.is_burst())
    return alerts.select(
        "ingest_id",
        "user_id",
        "velocity",
        clean_velocity.alias("clean_velocity"),
        verdict.alias("verdict"),
    )


def backtest_velocity_rule(
    transactions: DataFrame,
    window_minutes: Sequence[int] = (1, 10, 60, 1440),
    thresholds: Sequence[int] = (3, 5, 10, 20),
) -> DataFrame:
    """Return the alert count, user count and amount that each window and threshold combination would flag.

    All combinations share one ordering of the transactions, so rows are not replicated per combination.
    """
    valid = transactions.filter(EventRules().is_valid()).select(
        "user_id", "event_ts", "ingest_id", "amount"
    )
    user_aggs, report_rows = [], []
    for index, (minutes, threshold) in enumerate(product(window_minutes, thresholds)):
        is_alert = F.col(f"span_{threshold}") < F.lit(timedelta(minutes=minutes))
        alerts_col = f"alerts_{index}"
        amount_col = f"amount_{index}"
        user_aggs += [
            F.count_if(is_alert).alias(alerts_col),
            F.sum(F.when(is_alert, F.col("amount"))).alias(amount_col),
        ]
        report_rows.append(
            {
                "window_minutes": minutes,
                "threshold": threshold,
                "alerts": null_as_zero(F.sum(alerts_col)),
                "alerted_users": F.count_if(F.col(alerts_col) > 0),
                "alerted_amount": null_as_zero(F.sum(amount_col)),
            }
        )
    lag_intervals = with_lag_intervals(valid, "event_ts", ["ingest_id"], thresholds)
    return (
        lag_intervals.groupBy("user_id")
        .agg(*user_aggs)
        .select(explode_records(*report_rows))
    )
