"""Replay stored tables as streams, to backfill or test a streaming job."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fraudlake.sources.tables import SCHEMAS
from fraudlake.storage import (
    escape_glob,
    find,
    make_folder,
    move_file,
    create_scratch_folder,
)

# A micro-batch reads one file per core. Smaller files are not worth the task overhead; larger ones overload a task.
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 1_000_000
_BYTES_PER_CORE = 128 * 2**20
# By default Spark ignores files more than a week older than the newest one, which would drop backfill files.
_MAX_FILE_AGE = "365000d"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age and limits batch size by cluster size."""
    batch_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def stream_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Stream an input table's files as they arrive, in bounded batches, without sorting or copying them."""
    reader = (
        file_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
    )
    # The file source accepts a single file, or a folder that does not exist yet, only through a glob pattern.
    parent, separator, basename = escape_glob(location.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


class TableReplay:
    """Replays a table by copying it to range-partitioned files and moving them into a stream's input folder.

    Files are delivered in sequence, so each micro-batch covers the next range of ``order``. A small table is
    split into ``batches`` batches, and a large one into as many as needed. If ``in_step_with`` is a larger
    table, its batch count is used, so that a job reading both streams does not have to buffer either.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        batches: int = 2,
        in_step_with: DataFrame | None = None,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        row_count = rows.count()
        num_cores = self._spark.sparkContext.defaultParallelism
        max_row_count = (
            row_count if in_step_with is None else max(row_count, in_step_with.count())
        )
        batches = max(
            batches, math.ceil(max_row_count / (num_cores * _MAX_ROWS_PER_FILE))
        )
        self._files_per_batch = max(
            1, min(num_cores, row_count // (batches * _MIN_ROWS_PER_FILE))
        )
        num_files = batches * self._files_per_batch

        folder = create_scratch_folder(self._spark, "replay")
        # A unique row ID lets range boundaries fall between duplicates, which may be too many for one file.
        numbered_df = rows.withColumn("_row", F.monotonically_increasing_id())
        numbered_df.repartitionByRange(num_files, *order, "_row").drop(
            "_row"
        ).write.parquet(f"{folder}/cut")

        self._inbox = f"{folder}/inbox"
        make_folder(self._spark, self._inbox)
        self._files = sorted(
            find(self._spark, f"{folder}/cut", "part-*"), key=_parse_task_number
        )
        self._delivered = 0
        self._first_ms = int(time.time() * 1000)

    def deliver(self, batches: int | None = None) -> None:
        """Move the next ``batches`` batches into the input folder, or all remaining batches if None."""
        pending_files = self._files[self._delivered :]
        for file in (
            pending_files
            if batches is None
            else pending_files[: batches * self._files_per_batch]
        ):
            # The file source orders files by modification time and breaks ties by listing order.
            target = f"{self._inbox}/{self._delivered:09}.parquet"
            move_file(self._spark, file, target, self._first_ms + self._delivered)
            self._delivered += 1

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the rows as they are delivered."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("maxFilesPerTrigger", self._files_per_batch).parquet(
            self._inbox
        )


def replay(
    rows: DataFrame,
    order: Sequence[str],
    batches: int = 2,
    in_step_with: DataFrame | None = None,
) -> DataFrame:
    """Replay all rows as a stream whose micro-batches follow ``order``."""
    source = TableReplay(rows, order, batches, in_step_with)
    source.deliver()
    return source.stream()


def _parse_task_number(file: str) -> int:
    return int(file.rpartition("/")[2].split("-")[1])
