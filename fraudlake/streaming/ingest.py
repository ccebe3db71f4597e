"""Ingest: validate every topic message, score it by user velocity, and write it to bronze.

Records are JSON lines under ``<bronze>/lane=<lane>/year=/month=/day=/batch=``, partitioned by arrival date.
Valid messages go to ``enriched``, alerts also to ``fraud_alerts``, and invalid messages to ``dlq``, where the
raw ``payload`` is stored as base64 with its ``error_codes``.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import FraudRule
from fraudlake.functions.times import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    date_from_partitions,
    time_literal,
    utc_now,
)
from fraudlake.functions.values import null_as_zero
from fraudlake.operators.json_records import FAILURE_TYPES, SUCCESS, validate_messages
from fraudlake.operators.velocity import with_velocity
from fraudlake.sources.bronze import DEAD_LETTERS, ENRICHED, FRAUD_ALERTS
from fraudlake.sources.tables import read_or_empty
from fraudlake.storage import cached
from fraudlake.streaming.ingest_metrics import IngestMetrics
from fraudlake.streaming.runtime import StreamConfig, write_batch

log = logging.getLogger(__name__)

TOPIC_ORDER = ("arrived_at", "partition_id", "msg_offset")

_RECENT_SCHEMA = (
    "user_id string, arrived_at timestamp_ntz, partition_id bigint, msg_offset bigint"
)
_RECORD_SCHEMA = """partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz,
    event_id string, user_id string, amount double, device_type string, country string, timestamp string,
    velocity bigint, fraud_score double, fraud_reason string, processed_at string,
    msg_key string, payload binary, error_type string, error_codes string,
    lane string, year string, month string, day string, batch bigint"""


@dataclass(frozen=True)
class Ingest:
    """The ingest job. ``counts`` tracks how many messages this instance has written.

    State holds the events that can still count towards a user's velocity. The broker guarantees order only
    within a partition, so events are retained until the slowest partition seen so far has passed them, even if
    it is absent from the batch. Set ``in_arrival_order`` for a globally ordered source to skip this wait.
    """

    bronze_location: str
    progress: StreamConfig
    rule: FraudRule = FraudRule()
    rules: EventRules = EventRules()
    metrics: IngestMetrics | None = None
    in_arrival_order: bool = False
    counts: Counter[str] = field(default_factory=Counter, init=False)

    def run(self, messages: DataFrame) -> Counter[str]:
        """Consume a stream of ``topic_messages`` rows, resuming from the checkpoint."""
        raw_if_invalid = {
            name: F.when(~F.col("is_valid"), F.col(name))
            for name in ("msg_key", "payload")
        }
        validated_df = (
            validate_messages(messages, self.rules)
            .withColumns(raw_if_invalid)
            .drop("members")
        )
        self.progress.run(
            validated_df, self._process, appends_to=[self.bronze_location]
        )
        return self.counts

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Write one batch to all lanes. If the write fails, the batch fails and is not committed."""
        write_batch(
            records,
            self.bronze_location,
            batch_id,
            ["lane", *DATE_PARTITION_COLUMNS],
            "json",
        )

    def _process(self, validated_df: DataFrame, batch_id: int) -> None:
        state_store = self.progress.carried_rows(_RECENT_SCHEMA)
        with cached(validated_df):
            combined_df = state_store.with_batch(validated_df, batch_id)
            counts, min_watermark, max_watermark = _compute_batch_stats(combined_df)
            events = combined_df.filter(
                F.coalesce("is_valid", F.col("user_id").isNotNull())
            )
            self._store_and_measure(self._records(events, validated_df), batch_id)
            # A state row with a null user_id stores its partition's watermark (latest arrival time).
            partition_watermarks = combined_df.groupBy("partition_id").agg(
                F.max("arrived_at").alias("arrived_at")
            )
            retention_cutoff = time_literal(
                max_watermark if self.in_arrival_order else min_watermark
            ) - F.lit(self.rule.window)
            state_df = events.unionByName(
                partition_watermarks, allowMissingColumns=True
            )
            state_store.keep(
                state_df.filter(F.col("arrived_at") > retention_cutoff), batch_id
            )
        self.counts.update(counts)
        log.info("Ingest batch %d: %s", batch_id, dict(counts))

    def _store_and_measure(self, records: DataFrame, batch_id: int) -> None:
        if self.metrics is None:
            self.store(records, batch_id)
            return
        with cached(records):
            self.store(records, batch_id)
            self.metrics.publish(records, self.progress, batch_id)

    def _records(self, events: DataFrame, validated_df: DataFrame) -> DataFrame:
        events = events.drop("msg_key", "payload", "error_codes", "is_valid", "outcome")
        velocity_df = with_velocity(
            events,
            "arrived_at",
            ["is_new", "partition_id", "msg_offset"],
            self.rule.window,
        )
        lanes = F.when(F.col("is_alert"), F.lit([ENRICHED, FRAUD_ALERTS])).otherwise(
            F.lit([ENRICHED])
        )
        accepted_df = (
            velocity_df.filter("is_new")
            .withColumns(self.rule.verdict())
            .withColumn("lane", F.explode(lanes))
        )
        rejected_df = validated_df.filter(~F.col("is_valid")).select(
            *TOPIC_ORDER,
            "msg_key",
            "payload",
            F.col("outcome").alias("error_type"),
            "error_codes",
            F.lit(DEAD_LETTERS).alias("lane"),
        )
        records = accepted_df.drop("is_new", "is_alert").unionByName(
            rejected_df, allowMissingColumns=True
        )
        return records.withColumns(
            {
                "processed_at": F.lit(utc_now().isoformat()),
                **date_partition_columns("arrived_at"),
            }
        )


def read_lanes(spark: SparkSession, bronze_location: str) -> DataFrame:
    """Read the records written by ingest, with their ``lane`` and ``lane_date``."""
    records = read_or_empty(spark, bronze_location, _RECORD_SCHEMA, "json")
    return records.withColumn("lane_date", date_from_partitions()).drop(
        *DATE_PARTITION_COLUMNS
    )


def read_dead_letters(spark: SparkSession, bronze_location: str) -> DataFrame:
    """Read the dead-lettered messages in their original topic format."""
    dead_letters = read_lanes(spark, bronze_location).filter(
        F.col("lane") == DEAD_LETTERS
    )
    return dead_letters.select(
        "partition_id", "msg_offset", "msg_key", "payload", "arrived_at"
    )


def _compute_batch_stats(
    combined_df: DataFrame,
) -> tuple[Counter[str], datetime | None, datetime | None]:
    """Return a batch's message counts and the min and max partition watermarks (latest arrival times)."""
    outcomes = (SUCCESS, *FAILURE_TYPES)
    partition_stats = combined_df.groupBy("partition_id").agg(
        F.max("arrived_at").alias("reached"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes],
    )
    totals = partition_stats.agg(
        F.min("reached"),
        F.max("reached"),
        *[null_as_zero(F.sum(name)) for name in outcomes],
    )
    min_watermark, max_watermark, processed, *failures = totals.first()
    counts_by_error = {
        f"failed_{name}": count for name, count in zip(FAILURE_TYPES, failures)
    }
    counts = Counter(
        processed=processed,
        failed=sum(failures),
        dead_lettered=sum(failures),
        **counts_by_error,
    )
    return counts, min_watermark, max_watermark
