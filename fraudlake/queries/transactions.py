"""Queries over decoded card transactions and the alerts they raise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.plans import alerts, transactions
from fraudlake.sources.tables import load_table
from fraudlake.storage import create_scratch_folder


def decoded_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into valid and quarantined rows and return each row's failed checks."""
    validated = transactions.split_by_validity(
        _load_card_events(spark, data_dir), create_scratch_folder(spark, "validated")
    )
    return validated.select(
        "ingest_id", "is_valid", "failed_fields", "valid_with_long_country"
    )


def backfill_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill velocity, fraud score, reason and alert flag for historical transactions by event time."""
    scored = transactions.backfill_scores(
        _load_card_events(spark, data_dir), create_scratch_folder(spark, "backfill")
    )
    return scored.select(
        "ingest_id",
        "event_id",
        "user_id",
        "velocity",
        "fraud_score",
        "fraud_reason",
        "is_alert",
    )


def risk_lookup_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with device and country risk weights from the lookup table."""
    enriched = transactions.with_risk_weights(
        _load_card_events(spark, data_dir), load_table(spark, data_dir, "risk_lookups")
    )
    return enriched.select(
        "ingest_id", "device_weight", "country_weight", "device_known", "country_known"
    )


def fraud_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of fraud scores, with their count and sum."""
    return transactions.compute_score_histogram(_load_card_events(spark, data_dir))


def velocity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of ten-minute velocity for each arrival date."""
    return transactions.compute_daily_velocity_histogram(
        _load_card_events(spark, data_dir)
    )


def transaction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical transactions by country, device and outcome to reconcile with the live counters."""
    return transactions.compute_counters(_load_card_events(spark, data_dir))


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered events and the fields that differ between deliveries."""
    return transactions.find_redelivery_conflicts(_load_card_events(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily event arrival delays to help choose watermark delays for streaming jobs."""
    return transactions.compute_arrival_delays(_load_card_events(spark, data_dir))


def redelivery_false_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify velocity alerts as genuine or as false positives caused by redeliveries."""
    return alerts.classify_redelivery_alerts(_load_card_events(spark, data_dir))


def velocity_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the velocity rule on every combination of four window sizes and four thresholds."""
    return alerts.backtest_velocity_rule(_load_card_events(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into incidents for review."""
    return alerts.sessionize_alerts(
        alerts.detect_velocity_alerts(_load_card_events(spark, data_dir))
    )


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most alerts in each country."""
    return alerts.build_review_queue(
        alerts.detect_velocity_alerts(_load_card_events(spark, data_dir))
    )


def _load_card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "card_events")
