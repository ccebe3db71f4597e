"""Queries that run a streaming job over a table and return the job's persisted output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudlake.ml.models import ModelStore
from fraudlake.plans.transactions import ARRIVAL_ORDER
from fraudlake.sources.bronze import WRITE_ORDER
from fraudlake.sources.replay import replay, stream_table
from fraudlake.sources.tables import load_table, table_path
from fraudlake.storage import create_scratch_folder
from fraudlake.streaming import (
    enforcement,
    lag_gauges,
    layers,
    metrics,
    scoring,
    transactions,
)
from fraudlake.streaming.runtime import StreamConfig

_STREAM_ORDER = {
    "card_events": ARRIVAL_ORDER,
    "bronze_objects": WRITE_ORDER,
    "score_requests": ("requested_at",),
    "offset_snapshots": ("sampled_at",),
}


def stream_velocity_late_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time velocity on an out-of-order stream, routing late events separately."""
    routed = transactions.route_by_event_time(
        _replay_table(spark, data_dir, "card_events"), *_create_stream_output(spark)
    )
    return routed.select("ingest_id", "lane", "velocity", "is_alert")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions by dropping redeliveries that arrive within an hour."""
    deduplicated = transactions.drop_redeliveries(
        _replay_table(spark, data_dir, "card_events"), *_create_stream_output(spark)
    )
    return deduplicated.select(
        "ingest_id", "event_id", "user_id", "amount", "received_at"
    )


def stream_live_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running transaction counts by country, device and outcome."""
    return metrics.publish_counters(
        _stream_stored_table(spark, data_dir, "card_events"),
        *_create_stream_output(spark),
    )


def stream_event_rate_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and rejection rate over five-minute windows that slide every 30 seconds."""
    return metrics.track_event_rate(
        _replay_table(spark, data_dir, "card_events"), *_create_stream_output(spark)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with at least 1% of a day's traffic) using bounded state."""
    return metrics.track_heavy_users(
        _stream_stored_table(spark, data_dir, "card_events"),
        *_create_stream_output(spark),
    )


def stream_lag_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification whenever a partition's lag alert starts firing or resolves."""
    return metrics.notify_lag_changes(
        _replay_table(spark, data_dir, "offset_snapshots"),
        *_create_stream_output(spark),
    )


def lag_gauges_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lag and offset gauges from polled offsets, along with the lag alerts they trigger."""
    return lag_gauges.publish_lag_gauges(
        _replay_table(spark, data_dir, "offset_snapshots"),
        *_create_stream_output(spark),
    )


def stream_silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming bronze objects into silver, appending each event once."""
    output_path, config = _create_stream_output(spark)
    bronze_writes = _replay_table(spark, data_dir, "bronze_objects")
    return layers.append_to_silver(
        bronze_writes, output_path, create_scratch_folder(spark, "rejects"), config
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the gold country table from the stream of silver appends."""
    return layers.upsert_gold(
        _stream_stored_table(spark, data_dir, "silver_events"),
        *_create_stream_output(spark),
    )


def stream_score_with_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the latest usable model version as of the request time."""
    requests = _replay_table(spark, data_dir, "score_requests")
    return scoring.score_with_rollout(
        requests, table_path(data_dir, "model_versions"), *_create_stream_output(spark)
    )


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests, switching to a retrained model version after each day of silver loads."""
    silver = load_table(spark, data_dir, "silver_events").unionByName(
        load_table(spark, data_dir, "silver_appends")
    )
    requests, loads = _replay_with_requests(
        data_dir, silver.select(*scoring.LOAD_COLUMNS), ["loaded_at"]
    )
    models_dir = create_scratch_folder(spark, "models")
    return scoring.retrain_and_score(
        loads,
        requests,
        models_dir,
        *_create_stream_output(spark),
        loads_have_ended=True,
    )


def stream_blocked_but_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each blocked request to any payments that were charged despite the block."""
    payments = load_table(spark, data_dir, "card_events").select(
        *enforcement.CHARGE_COLUMNS
    )
    requests, charges = _replay_with_requests(data_dir, payments, ARRIVAL_ORDER)
    model = ModelStore(spark, table_path(data_dir, "model_versions")).load()
    return enforcement.find_blocked_but_charged(
        requests, charges, model, *_create_stream_output(spark)
    ).drop("is_final")


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(load_table(spark, data_dir, table), _STREAM_ORDER[table])


def _replay_with_requests(
    data_dir: str, other_df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Replay the scoring requests and ``other_df`` as two synchronised streams."""
    requests = load_table(other_df.sparkSession, data_dir, "score_requests")
    return (
        replay(requests, _STREAM_ORDER["score_requests"], in_step_with=other_df),
        replay(other_df, order_by, in_step_with=requests),
    )


def _stream_stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table), table)


def _create_stream_output(spark: SparkSession) -> tuple[str, StreamConfig]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/output", StreamConfig(f"{scratch_dir}/checkpoint")
