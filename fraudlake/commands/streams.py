"""Commands that run the streaming jobs."""

from __future__ import annotations

import logging
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import FraudRule
from fraudlake.ml.models import DEFAULT_VERSION, ModelStore
from fraudlake.plans.monitoring import LagAlert
from fraudlake.sources.broker import (
    OffsetRecorder,
    Subscription,
    stream_message_lines,
    subscribe,
)
from fraudlake.sources.replay import stream_table
from fraudlake.streaming import enforcement, layers, scoring
from fraudlake.streaming.ingest import Ingest
from fraudlake.streaming.ingest_metrics import IngestMetrics
from fraudlake.streaming.lag_gauges import publish_lag_gauges
from fraudlake.streaming.metrics import (
    notify_lag_changes,
    publish_counters,
    track_event_rate,
    track_heavy_users,
)
from fraudlake.streaming.runtime import StreamConfig
from fraudlake.streaming.transactions import drop_redeliveries, route_by_event_time

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    messages: str,
    bronze: str,
    checkpoint: str,
    message_format: Literal["parquet", "lines"] = "parquet",
    window_minutes: int = FraudRule.window_minutes,
    velocity_threshold: int = FraudRule.velocity_threshold,
    alert_threshold: float = FraudRule.alert_threshold,
    max_country_length: int = EventRules.max_country_length,
    metrics: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate and score messages from a landing directory, and write the three bronze datasets."""
    is_parquet = message_format == "parquet"
    messages_df = (
        stream_table(spark, messages, "topic_messages")
        if is_parquet
        else stream_message_lines(spark, messages)
    )
    fraud_rule = FraudRule(window_minutes, velocity_threshold, alert_threshold)
    event_rules = EventRules(max_country_length=max_country_length)
    # JSON Lines files are processed in order of modification time, which is their arrival time.
    _run_ingest(
        messages_df,
        Ingest(
            bronze,
            StreamConfig(checkpoint, interval),
            fraud_rule,
            event_rules,
            _create_metrics(metrics),
            not is_parquet,
        ),
    )


def ingest_broker(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    bronze: str,
    checkpoint: str,
    max_messages: int = Subscription.max_messages_per_batch,
    window_minutes: int = FraudRule.window_minutes,
    velocity_threshold: int = FraudRule.velocity_threshold,
    alert_threshold: float = FraudRule.alert_threshold,
    max_country_length: int = EventRules.max_country_length,
    metrics: str | None = None,
    offsets: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate and score a Kafka topic from its earliest offset, and write the three bronze datasets."""
    subscription = Subscription(
        bootstrap_servers, topic, max_messages_per_batch=max_messages
    )

    def record_offset_snapshot(snapshot_df: DataFrame) -> None:
        if offsets:
            snapshot_df.write.parquet(offsets, mode="append")
        if metrics:
            IngestMetrics(metrics).publish_poll(snapshot_df)

    if offsets or metrics:
        spark.streams.addListener(
            OffsetRecorder(spark, subscription, record_offset_snapshot)
        )
    fraud_rule = FraudRule(window_minutes, velocity_threshold, alert_threshold)
    event_rules = EventRules(max_country_length=max_country_length)
    job = Ingest(
        bronze,
        StreamConfig(checkpoint, interval),
        fraud_rule,
        event_rules,
        _create_metrics(metrics),
    )
    _run_ingest(subscribe(spark, subscription), job)


def stream_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rejects: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream the bronze write log and append deduplicated events to silver."""
    bronze_df = stream_table(spark, bronze, "bronze_objects")
    layers.append_to_silver(
        bronze_df, silver, rejects, StreamConfig(checkpoint, interval)
    )


def stream_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Upsert the gold country metrics as rows are appended to silver."""
    layers.upsert_gold(
        stream_table(spark, silver, "silver_events"),
        gold,
        StreamConfig(checkpoint, interval),
    )


def stream_velocity(
    spark: SparkSession,
    transactions: str,
    output: str,
    checkpoint: str,
    window_minutes: int = FraudRule.window_minutes,
    velocity_threshold: int = FraudRule.velocity_threshold,
    allowed_delay_minutes: float = 10,
    interval: str | None = None,
) -> None:
    """Track event-time velocity per user, routing late-arriving transactions to a separate output."""
    rule = FraudRule(window_minutes, velocity_threshold)
    allowed_delay = timedelta(minutes=allowed_delay_minutes)
    transactions_df = stream_table(spark, transactions, "card_events")
    route_by_event_time(
        transactions_df, output, StreamConfig(checkpoint, interval), rule, allowed_delay
    )


def stream_dedup(
    spark: SparkSession,
    transactions: str,
    output: str,
    checkpoint: str,
    memory_minutes: float = 60,
    interval: str | None = None,
) -> None:
    """Deduplicate transactions that are redelivered within the state retention window."""
    transactions_df = stream_table(spark, transactions, "card_events")
    drop_redeliveries(
        transactions_df,
        output,
        StreamConfig(checkpoint, interval),
        timedelta(minutes=memory_minutes),
    )


def stream_counters(
    spark: SparkSession,
    transactions: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain running transaction totals by country, device and outcome."""
    publish_counters(
        stream_table(spark, transactions, "card_events"),
        output,
        StreamConfig(checkpoint, interval),
    )


def stream_rate(
    spark: SparkSession,
    transactions: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Record throughput and rejection rate over sliding five-minute windows."""
    track_event_rate(
        stream_table(spark, transactions, "card_events"),
        output,
        StreamConfig(checkpoint, interval),
    )


def stream_heavy_users(
    spark: SparkSession,
    transactions: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Track heavy hitters: users who account for a large share of daily traffic."""
    track_heavy_users(
        stream_table(spark, transactions, "card_events"),
        output,
        StreamConfig(checkpoint, interval),
    )


def stream_lag_notices(
    spark: SparkSession,
    offsets: str,
    output: str,
    checkpoint: str,
    lag_threshold: float = LagAlert.threshold,
    duration_minutes: float = 5,
    interval: str | None = None,
) -> None:
    """Append a notification whenever a partition's lag alert starts firing or resolves."""
    alert = LagAlert(lag_threshold, timedelta(minutes=duration_minutes))
    notify_lag_changes(
        stream_table(spark, offsets, "offset_snapshots"),
        output,
        StreamConfig(checkpoint, interval),
        alert,
    )


def stream_lag_gauges(
    spark: SparkSession,
    offsets: str,
    samples: str,
    checkpoint: str,
    lag_threshold: float = LagAlert.threshold,
    duration_minutes: float = 5,
    interval: str | None = None,
) -> None:
    """Publish lag and offset gauges from offset snapshots as metric samples, along with any firing alerts."""
    alert = LagAlert(lag_threshold, timedelta(minutes=duration_minutes))
    publish_lag_gauges(
        stream_table(spark, offsets, "offset_snapshots"),
        samples,
        StreamConfig(checkpoint, interval),
        alert,
    )


def stream_score(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    checkpoint: str,
    silver: str | None = None,
    retrain_hours: float = 24,
    loads_have_ended: bool = False,
    interval: str | None = None,
) -> None:
    """Score each request with the latest model version as of its request time.

    With --silver, also train a new version after each period in which rows were appended to silver.
    """
    requests_df = stream_table(spark, requests, "score_requests")
    config = StreamConfig(checkpoint, interval)
    if silver is None:
        scoring.score_with_rollout(requests_df, models, output, config)
    else:
        silver_df = stream_table(spark, silver, "silver_events")
        retrain_period = timedelta(hours=retrain_hours)
        scoring.retrain_and_score(
            silver_df,
            requests_df,
            models,
            output,
            config,
            retrain_period,
            loads_have_ended,
        )


def stream_blocked_charges(
    spark: SparkSession,
    requests: str,
    transactions: str,
    models: str,
    output: str,
    checkpoint: str,
    version: str = DEFAULT_VERSION,
    interval: str | None = None,
) -> None:
    """Find payments that were charged even though the model blocked them."""
    requests_df = stream_table(spark, requests, "score_requests")
    transactions_df = stream_table(spark, transactions, "card_events")
    model = ModelStore(spark, models).load(version)
    enforcement.find_blocked_but_charged(
        requests_df, transactions_df, model, output, StreamConfig(checkpoint, interval)
    )


def _create_metrics(path: str | None) -> IngestMetrics | None:
    return IngestMetrics(path) if path else None


def _run_ingest(messages: DataFrame, job: Ingest) -> None:
    counts = job.run(messages)
    totals = [counts[name] for name in ("processed", "failed", "dead_lettered")]
    log.info("Messages processed: %d, failed: %d, dead-lettered: %d", *totals)
