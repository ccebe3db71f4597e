"""Queries over the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake import runs
from fraudlake.operators.json_records import validate_messages
from fraudlake.plans import gold, messages
from fraudlake.sources.replay import replay
from fraudlake.sources.tables import load_table
from fraudlake.storage import create_scratch_folder
from fraudlake.streaming.ingest import TOPIC_ORDER, Ingest, read_lanes
from fraudlake.streaming.ingest_metrics import IngestMetrics
from fraudlake.streaming.runtime import StreamConfig


def ingest_stream_to_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through validation and scoring, returning one row per message and bronze lane."""
    lake = runs.Lake.under(create_scratch_folder(spark, "ingest"))
    job = Ingest(
        lake.bronze, StreamConfig(lake.ingest_checkpoint), in_arrival_order=True
    )
    job.run(replay(_load_topic_messages(spark, data_dir), TOPIC_ORDER))
    return read_lanes(spark, lake.bronze).select(
        *messages.POSITION_COLUMNS,
        "lane",
        "lane_date",
        "event_id",
        "user_id",
        "velocity",
        "fraud_score",
        "fraud_reason",
    )


def ingest_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters and histograms published by the ingest job after it consumes the whole topic."""
    lake = runs.Lake.under(create_scratch_folder(spark, "ingest"))
    metrics = IngestMetrics(create_scratch_folder(spark, "metrics"))
    job = Ingest(
        lake.bronze,
        StreamConfig(lake.ingest_checkpoint),
        metrics=metrics,
        in_arrival_order=True,
    )
    job.run(replay(_load_topic_messages(spark, data_dir), TOPIC_ORDER))
    return metrics.latest(spark).select("metric_name", "label_value", "reading")


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic through bronze, silver and the quality gate, and return the gold country metrics."""
    lake = runs.Lake.under(create_scratch_folder(spark, "lake"))
    runs.run_from_topic(
        replay(_load_topic_messages(spark, data_dir), TOPIC_ORDER),
        lake,
        in_arrival_order=True,
    )
    return gold.read_gold(spark, lake.gold)


def message_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the event schema and return all of its error codes."""
    return validate_messages(_load_topic_messages(spark, data_dir)).select(
        *messages.POSITION_COLUMNS, "is_valid", "error_codes"
    )


def ingest_outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and failed messages per hour, with the cumulative size of the dead-letter queue."""
    return messages.count_hourly_outcomes(_load_topic_messages(spark, data_dir))


def dlq_daily_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages per day and error code, including how many had no other error."""
    return messages.summarize_daily_rejections(_load_topic_messages(spark, data_dir))


def dlq_repair_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead-letter messages with recoverable errors and write them out for reingestion."""
    location = create_scratch_folder(spark, "dead-letters")
    return messages.replay_dead_letters(
        _load_topic_messages(spark, data_dir), f"{location}/replay", f"{location}/dead"
    )


def republish_events_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid stored transactions as keyed JSON messages that pass ingest validation."""
    written = messages.republish(
        load_table(spark, data_dir, "card_events"),
        create_scratch_folder(spark, "topic"),
    )
    payload = F.col("payload").cast("string")
    return written.select(
        F.col("msg_offset").alias("ingest_id"), "msg_key", "time_text", payload
    )


def _load_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "topic_messages")
