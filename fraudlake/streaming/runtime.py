"""Shared runtime for streaming jobs: query execution, exactly-once batch writes, and state management.

Order-independent aggregates use Spark's state store, after a partial aggregation.
Logic that depends on row order within a key does not, because keyed state sends all rows of a hot
key to one task. Those jobs run the skew-resistant batch operators on each micro-batch, combined with the
few earlier rows they still need, which :class:`BatchStateStore` persists between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlake.errors import StorageError
from fraudlake.operators.dedup import last_per_key
from fraudlake.operators.joins import anti_join_history
from fraudlake.session import SHUFFLE_PARTITIONS, session_settings, task_count
from fraudlake.sources.tables import (
    create_empty_df,
    read_or_empty,
    overwrite_partitions,
)
from fraudlake.storage import find, has_glob_match, scratch_scope

BATCH = "batch"

# No job waits on a watermark to emit results, so no-data micro-batches are unnecessary.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as ``"30 seconds"`` the job runs until it is stopped. Without one it processes
    the available input and returns; the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        appends_to: Sequence[str] = (),
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. If it raises, the next run retries the batch.

        A new checkpoint restarts at batch 0, so it is rejected if a location in ``appends_to`` already has batches.
        """
        spark = stream.sparkSession
        existing_outputs = [
            location
            for location in appends_to
            if has_glob_match(spark, location, "*=*")
        ]
        if existing_outputs and not has_glob_match(
            spark, f"{self.checkpoint}/query/offsets", "[0-9]*"
        ):
            raise StorageError(
                f"{existing_outputs[0]} was not written from the checkpoint {self.checkpoint}, which is new"
            )

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_with_cleanup)
            .trigger(**trigger)
        )
        # A query copies the session's settings when it starts.
        with session_settings(
            spark, {**_STREAM_SETTINGS, SHUFFLE_PARTITIONS: str(task_count(spark))}
        ):
            query = writer.start(checkpointLocation=f"{self.checkpoint}/query")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def finished_batches(self, spark: SparkSession) -> int:
        """Return the number of batches committed across all runs."""
        commits = find(spark, f"{self.checkpoint}/query/commits", "[0-9]*")
        return max(
            (int(commit.rpartition("/")[2]) + 1 for commit in commits), default=0
        )

    def carried_rows(self, schema: str, name: str = "carried") -> BatchStateStore:
        """Return a state store located in the job's checkpoint directory."""
        return BatchStateStore(f"{self.checkpoint}/{name}", schema)


@dataclass(frozen=True)
class BatchStateStore:
    """A state table persisted between micro-batches.

    Batches alternate between two folders. A retried batch therefore finds the previous batch's state
    intact, regardless of what the failed attempt wrote, and old state needs no cleanup.
    """

    location: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the previous batch's state. Missing state fails the batch instead of being treated as empty."""
        if batch_id == 0:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def with_batch(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Union the batch with the previous state, flagging the batch's rows with ``is_new``."""
        state_df = self.before(batch_df.sparkSession, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        return batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )

    def keep(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save the state columns of ``df`` for the next batch and return the stored state."""
        columns = StructType.fromDDL(self.schema).names
        df.select(*columns).write.parquet(self._folder(batch_id), mode="overwrite")
        return self.before(df.sparkSession, batch_id + 1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/{'odd' if batch_id % 2 else 'even'}"


def write_batch(
    df: DataFrame,
    location: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Append a batch exactly once by writing it to its own ``batch=`` partitions, which a retry overwrites."""
    overwrite_partitions(
        df.withColumn(BATCH, F.lit(batch_id)), location, [*partition_by, BATCH], fmt
    )


def exclude_written_keys(
    df: DataFrame, written_df: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Drop rows whose key another batch wrote to ``written_df``. ``df`` must have one row per key.

    The output itself serves as deduplication state, so duplicates are detected however late they arrive.
    """
    return anti_join_history(df, written_df.filter(F.col(BATCH) != batch_id), key)


def read_latest(
    spark: SparkSession, location: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read the latest row for each key from an append-only table of batch updates."""
    updates = read_or_empty(spark, location, f"{schema}, {BATCH} bigint")
    return last_per_key(updates, keys, [BATCH]).drop(BATCH)
