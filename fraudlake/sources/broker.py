"""Streaming sources for the event topic: a Kafka broker or a landing folder of JSON Lines files.

Reading from a broker requires Spark's ``spark-sql-kafka`` package.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from fraudlake.functions.times import timestamp_to_ntz, time_literal
from fraudlake.sources.replay import file_stream_reader
from fraudlake.sources.tables import create_literal_df

_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class Subscription:
    """Kafka connection settings and the maximum number of messages per micro-batch."""

    bootstrap_servers: str
    topic: str
    group_prefix: str = "fraudlake-ingest"
    max_messages_per_batch: int = 1_000_000

    def options(self) -> dict[str, str]:
        """Return reader options that start from the earliest offset, limit batch size and fail on data loss.

        Offsets are not committed to the broker. They are tracked in the query's checkpoint, which commits a
        batch only after it has been written.
        """
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "groupIdPrefix": self.group_prefix,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            "failOnDataLoss": "true",
        }


def subscribe(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Read the topic as a stream of messages. A high-volume partition is split across several tasks."""
    reader = spark.readStream.format("kafka").option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    return records_to_messages(reader.options(**subscription.options()).load())


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``topic_messages`` schema.

    The record timestamp is used as the arrival time only if the broker set it (``LogAppendTime``). A producer
    that sets its own timestamps could spread a burst over hours, so those records use the batch timestamp.
    """
    is_log_append_time = F.col("timestampType") == _LOG_APPEND_TIME
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.col("value").alias("payload"),
        timestamp_to_ntz(
            F.when(is_log_append_time, F.col("timestamp")).otherwise(
                F.current_timestamp()
            )
        ).alias("arrived_at"),
    )


def stream_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each non-empty line of the files in a landing folder as a message.

    Each file maps to a partition, and its modification time is the arrival time of all its lines. Offsets increase
    line by line, with gaps where a large file was split across tasks. Payload bytes are preserved.
    """
    lines_df = file_stream_reader(spark).text(folder)
    messages_df = lines_df.select(
        F.xxhash64("_metadata.file_path").alias("partition_id"),
        F.col("_metadata.file_block_start").alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value").cast("binary").alias("payload"),
        timestamp_to_ntz("_metadata.file_modification_time").alias("arrived_at"),
    )

    # Spark has no built-in row numbering for streaming DataFrames.
    def assign_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        line_counts = Counter()
        for batch_pdf in batches:
            for split_key, split_pdf in batch_pdf.groupby(
                ["partition_id", "msg_offset"], sort=False
            ):
                yield split_pdf.assign(
                    msg_offset=split_pdf["msg_offset"]
                    + line_counts[split_key]
                    + np.arange(len(split_pdf))
                )
                line_counts[split_key] += len(split_pdf)

    return messages_df.mapInPandas(assign_offsets, messages_df.schema).where(
        F.length("payload") > 0
    )


class OffsetRecorder(StreamingQueryListener):
    """Passes committed and log end offsets to ``store`` as ``offset_snapshots`` rows after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        store: Callable[[DataFrame], None],
    ):
        self._spark = spark
        self._subscription = subscription
        self._store = store

    def onQueryProgress(self, event) -> None:
        """Record an offset snapshot with one row per partition."""
        [source] = event.progress.sources
        committed_offsets, end_offsets = (
            self._by_partition(offsets_json)
            for offsets_json in (source.endOffset, source.latestOffset)
        )
        snapshot_rows = [
            {
                "consumer_group": self._subscription.group_prefix,
                "partition_no": int(partition),
                "sampled_at": time_literal(
                    datetime.fromisoformat(event.progress.timestamp.removesuffix("Z"))
                ),
                "committed_offset": F.lit(committed_offsets.get(partition)).cast(
                    "bigint"
                ),
                "end_offset": F.lit(end_offsets.get(partition)).cast("bigint"),
            }
            for partition in {**committed_offsets, **end_offsets}
        ]
        if snapshot_rows:
            self._store(create_literal_df(self._spark, *snapshot_rows))

    def onQueryStarted(self, event) -> None:
        """No-op: there are no offsets to record yet."""

    def onQueryTerminated(self, event) -> None:
        """No-op: the last batch has already been recorded."""

    def _by_partition(self, offsets_json: str | None) -> dict[str, int]:
        has_offsets = offsets_json is not None and offsets_json.startswith("{")
        return (
            json.loads(offsets_json).get(self._subscription.topic, {})
            if has_offsets
            else {}
        )
