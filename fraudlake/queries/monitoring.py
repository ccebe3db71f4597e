"""Queries over the consumers' scraped metrics and polled offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.plans import monitoring
from fraudlake.sources.tables import load_table, overwrite_table
from fraudlake.storage import create_scratch_folder


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per partition at each poll, with each consumer group's total and maximum lag."""
    return monitoring.partition_lag(load_table(spark, data_dir, "offset_snapshots"))


def consumer_lag_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each partition's oldest uncommitted message at each poll."""
    return monitoring.compute_lag_age(load_table(spark, data_dir, "offset_snapshots"))


def consumer_stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a partition's committed offset stalled for at least five minutes despite a backlog."""
    return monitoring.detect_stall_episodes(
        load_table(spark, data_dir, "offset_snapshots")
    )


def processed_rate_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record events processed per second over a five-minute window, evaluated every 30 seconds."""
    return overwrite_table(
        monitoring.compute_counter_rate(_samples(spark, data_dir)),
        create_scratch_folder(spark, "rate"),
    )


def failure_ratio_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and failed events per hour across all consumers, with each outcome's share."""
    return monitoring.compute_hourly_outcome_shares(_samples(spark, data_dir))


def lag_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a consumer's lag exceeded 10,000 for at least five minutes."""
    return monitoring.detect_alert_episodes(_samples(spark, data_dir))


def lag_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the lag alerts of all consumers into one notification state per evaluation."""
    return monitoring.group_alerts(
        monitoring.detect_alert_episodes(_samples(spark, data_dir))
    )


def lane_write_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed lane writes per hour and error type, counting those recovered by retry or silently lost."""
    return monitoring.summarize_lane_write_failures(
        load_table(spark, data_dir, "ingest_traces")
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "metric_samples")
