"""Validation, batch scoring, enrichment and delivery monitoring for decoded card transactions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import FraudRule
from fraudlake.functions.times import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    to_microseconds,
)
from fraudlake.functions.values import has_text, is_finite, concat_true_condition_names
from fraudlake.operators.dedup import last_per_key
from fraudlake.operators.distributions import (
    percentile_from_ranks,
    cumulative_histogram,
    compute_value_ranks,
)
from fraudlake.operators.joins import lookup_join
from fraudlake.operators.velocity import with_velocity
from fraudlake.sources.tables import rebalance_by_partition, overwrite_table
from fraudlake.storage import materialize

ARRIVAL_ORDER = ("received_at", "ingest_id")

# Bucket bounds of the two published histograms.
SCORE_BUCKETS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0)
VELOCITY_BUCKETS = (1, 2, 3, 5, 10, 20)

_PAYLOAD_COLUMNS = ("user_id", "amount", "device_type", "country", "event_ts")


def split_by_validity(
    transactions: DataFrame, location: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Write each row and its failed checks to the ``verdict=accepted`` or ``verdict=quarantined`` partition.

    ``valid_with_long_country`` flags the rows that would be valid without the maximum country length.
    """
    validated = transactions.withColumns(
        {
            "is_valid": rules.is_valid(),
            "failed_fields": rules.failed_fields(),
            "valid_with_long_country": replace(
                rules, max_country_length=None
            ).is_valid(),
        }
    )
    verdict = F.when(F.col("is_valid"), "accepted").otherwise("quarantined")
    return overwrite_table(
        validated.withColumn("verdict", verdict), location, ["verdict"]
    )


def score_transactions(
    transactions: DataFrame,
    fraud_rule: FraudRule = FraudRule(),
    clock: str = "event_ts",
    rules: EventRules = EventRules(),
) -> DataFrame:
    """Return the valid transactions with ``velocity``, ``fraud_score``, ``fraud_reason`` and ``is_alert`` added.

    ``clock`` names the timestamp column used to compute velocity.
    """
    valid = transactions.filter(rules.is_valid())
    return with_velocity(
        valid, clock, ["ingest_id"], fraud_rule.window, sized_like=transactions
    ).withColumns(fraud_rule.verdict())


def backfill_scores(
    transactions: DataFrame,
    location: str,
    fraud_rule: FraudRule = FraudRule(),
    rules: EventRules = EventRules(),
) -> DataFrame:
    """Backfill the ``scored``, ``alerts`` and ``dead_letters`` tables using event time and return ``scored``."""
    scored = score_transactions(transactions, fraud_rule, rules=rules).withColumns(
        date_partition_columns("event_ts")
    )
    written = overwrite_table(
        rebalance_by_partition(scored, DATE_PARTITION_COLUMNS),
        f"{location}/scored",
        DATE_PARTITION_COLUMNS,
    )
    overwrite_table(
        written.filter("is_alert"), f"{location}/alerts", DATE_PARTITION_COLUMNS
    )
    invalid = transactions.filter(~rules.is_valid()).withColumn(
        "failed_fields", rules.failed_fields()
    )
    overwrite_table(invalid, f"{location}/dead_letters")
    return written


def compute_score_histogram(transactions: DataFrame) -> DataFrame:
    """Compute the cumulative histogram of fraud scores."""
    scores = score_transactions(transactions).select(
        F.col("fraud_score").alias("score")
    )
    return cumulative_histogram(scores, "score", SCORE_BUCKETS)


def compute_daily_velocity_histogram(transactions: DataFrame) -> DataFrame:
    """Compute the cumulative velocity histogram per day, using arrival time to match streaming ingest."""
    scored = score_transactions(transactions, clock="received_at")
    with_date = scored.withColumn("received_date", F.col("received_at").cast("date"))
    return cumulative_histogram(
        with_date, "velocity", VELOCITY_BUCKETS, ["received_date"]
    )


def compute_counters(
    transactions: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Count events by country, by device and by outcome in a batch or streaming DataFrame."""
    success_labels = F.map_from_arrays(
        F.lit(["events_by_country", "events_by_device", "events_processed_total"]),
        F.array("country", "device_type", F.lit("success")),
    )
    failure_labels = F.create_map(
        F.lit("events_failed_total"), F.lit("schema_validation")
    )
    metric_labels = F.explode(
        F.when(rules.is_valid(), success_labels).otherwise(failure_labels)
    )
    increments = transactions.select(metric_labels.alias("metric_name", "label_value"))
    return increments.groupBy("metric_name", "label_value").agg(
        F.count("*").alias("total")
    )


def with_risk_weights(
    transactions: DataFrame,
    change_log: DataFrame,
    default_device_weight: float = 0.2,
    default_country_weight: float = 0.0,
) -> DataFrame:
    """Add the latest device and country weights from a manually maintained change log, each with a match flag."""
    valid_changes = change_log.filter(
        F.col("field_value").isNotNull() & is_finite("weight")
    )
    # Materialize so Spark can choose a broadcast join from the actual size, or otherwise split skewed partitions.
    latest_weights = materialize(
        last_per_key(
            valid_changes, ["field_name", "field_value"], ["updated_at", "weight"]
        )
    )
    fields = (
        ("device_type", "device", default_device_weight),
        ("country", "country", default_country_weight),
    )
    for column, prefix, default in fields:
        weights = latest_weights.filter(F.col("field_name") == column).select(
            F.col("field_value").alias(column), "weight"
        )
        weight_columns = {
            f"{prefix}_weight": F.coalesce("weight", F.lit(default)),
            f"{prefix}_known": F.col("weight").isNotNull(),
        }
        transactions = (
            transactions.join(weights, column, "left")
            .withColumns(weight_columns)
            .drop("weight")
        )
    return transactions


def find_redelivery_conflicts(transactions: DataFrame) -> DataFrame:
    """Return the events delivered more than once, with the fields that differ between their deliveries."""
    # Most events have no duplicates, and counting by a compact hash of the ID filters them out cheaply.
    hashed = transactions.filter(has_text("event_id")).withColumn(
        "id_hash", F.xxhash64("event_id")
    )
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().filter(F.col("count") > 1).select("id_hash")
    )
    # Wrap values in a struct so that min, max and count_distinct do not skip nulls.
    mismatch_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in _PAYLOAD_COLUMNS
    }
    return (
        lookup_join(hashed, duplicate_hashes, ["id_hash"], "left_semi")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(F.struct(*_PAYLOAD_COLUMNS)).alias("variants"),
            concat_true_condition_names(mismatch_conditions).alias("differing_fields"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count_distinct(F.col("received_at").cast("date")).alias("delivery_days"),
        )
        .filter(F.col("deliveries") > 1)
    )


def compute_arrival_delays(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of arrival delay, in microseconds, per arrival date."""
    delays = transactions.filter(F.col("event_ts").isNotNull()).select(
        F.col("received_at").cast("date").alias("received_date"),
        (to_microseconds("received_at") - to_microseconds("event_ts")).alias("delay"),
    )
    delay = F.col("delay")
    occurrences = F.col("occurrences")
    ten_minutes_us = timedelta(minutes=10) // timedelta.resolution
    return (
        compute_value_ranks(delays, "delay", ["received_date"])
        .groupBy("received_date")
        .agg(
            F.sum(occurrences).alias("events"),
            F.sum(F.when(delay < 0, occurrences).otherwise(0)).alias("ahead_count"),
            F.sum(F.when(delay > ten_minutes_us, occurrences).otherwise(0)).alias(
                "over_10min_count"
            ),
            *[
                percentile_from_ranks("delay", percent).alias(f"p{percent}_delay_us")
                for percent in (50, 95, 99)
            ],
            F.max(delay).alias("max_delay_us"),
        )
    )
