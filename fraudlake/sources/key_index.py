"""An index for key lookups over a job's appended data, without shuffling or listing the full history.

The job's steps (batches or loads) are compacted into segments of 1, 2, 4, 8, ... steps, following the bits of a
binary counter. Each segment is a Spark table bucketed by the key. A row is therefore rewritten O(log n) times,
and a lookup joins O(log n) segments while shuffling only the lookup keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.session import task_count
from fraudlake.sources.tables import create_empty_df
from fraudlake.storage import escape_glob, find, make_folder, materialize, qualify_path

# Up to this many keys are pushed down as a scan filter, enabling bucket pruning and row group skipping.
_MAX_FILTER_KEYS = 100


@dataclass(frozen=True)
class KeyIndex:
    """An index, stored at ``location``, over selected columns of appended Parquet folders.

    ``sources`` maps each root to a glob prefix, such as ``*/batch=``, to which the step number is appended.
    ``condense`` drops the rows of a segment that no lookup needs. The index catches up from the source folders
    whenever it is stale, so a retried step or a lost index needs no manual repair.
    """

    location: str
    schema: str
    key: str
    sources: dict[str, str]
    condense: Callable[[DataFrame], DataFrame] = lambda df: df.distinct()

    def look_up(self, lookup_df: DataFrame, before_step: int) -> DataFrame:
        """Return the indexed rows from steps before ``before_step`` whose key occurs in ``lookup_df``."""
        spark = lookup_df.sparkSession
        if before_step == 0:
            return create_empty_df(spark, self.schema)
        keys_df = materialize(lookup_df.select(self.key).distinct())
        filter_keys = [key for [key] in keys_df.take(_MAX_FILTER_KEYS + 1)]
        segment_dfs = [
            self._stored(spark, steps) or self._merge(spark, steps)
            for steps in _binary_step_ranges(before_step)
        ]
        if len(filter_keys) <= _MAX_FILTER_KEYS:
            return reduce(
                DataFrame.union,
                [
                    segment_df.filter(F.col(self.key).isin(filter_keys))
                    for segment_df in segment_dfs
                ],
            )
        return reduce(
            DataFrame.union,
            [
                segment_df.join(
                    keys_df, segment_df[self.key] == keys_df[self.key], "left_semi"
                )
                for segment_df in segment_dfs
            ],
        )

    def unknown(self, df: DataFrame, before_step: int) -> DataFrame:
        """Return the rows of ``df`` whose key was not appended by any earlier step."""
        return df.join(self.look_up(df, before_step), self.key, "left_anti").select(
            *df.columns
        )

    def _folder(self, steps: range) -> str:
        """Return a segment's folder. Equal-sized segments share one, as each is compacted before the next is due."""
        return f"{self.location}/steps-{len(steps)}"

    def _stored(self, spark: SparkSession, steps: range) -> DataFrame | None:
        for marker in find(
            spark, self._folder(steps), f"_until.{steps.stop}.buckets.*"
        ):
            bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {marker.rpartition('.')[2]} BUCKETS"
            path = marker.rpartition("/")[0].replace("\\", "\\\\").replace("'", "\\'")
            with _temp_table_name(spark) as table_name:
                spark.sql(
                    f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{path}'"
                )
                return spark.table(table_name)
        return None

    def _merge(self, spark: SparkSession, steps: range) -> DataFrame:
        subranges = [
            step_range
            for step_range in _binary_step_ranges(steps.stop - 1)
            if step_range.start >= steps.start
        ]
        segment_dfs = [
            self._stored(spark, step_range) or self._appended(spark, step_range)
            for step_range in subranges
        ]
        merged_df = self.condense(
            reduce(DataFrame.union, segment_dfs, self._appended(spark, steps[-1:]))
        )
        num_buckets = task_count(spark)
        with _temp_table_name(spark) as table_name:
            writer = (
                merged_df.repartition(num_buckets, self.key)
                .write.bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=unquote(qualify_path(spark, self._folder(steps))),
            )
        make_folder(
            spark, f"{self._folder(steps)}/_until.{steps.stop}.buckets.{num_buckets}"
        )
        return self._stored(spark, steps)

    def _appended(self, spark: SparkSession, steps: range) -> DataFrame:
        step_glob = steps[0] if len(steps) == 1 else "*"
        matches = [
            match
            for root, pattern in self.sources.items()
            for match in find(spark, root, f"{pattern}{step_glob}")
        ]
        folders = [
            escape_glob(folder)
            for folder in matches
            if int(folder.rpartition("=")[2]) in steps
        ]
        return (
            spark.read.schema(self.schema).parquet(*folders)
            if folders
            else create_empty_df(spark, self.schema)
        )


def _binary_step_ranges(num_steps: int) -> list[range]:
    """Split the first ``num_steps`` steps into one range per set bit of that number, largest first."""
    sizes = [
        1 << bit
        for bit in reversed(range(num_steps.bit_length()))
        if num_steps >> bit & 1
    ]
    return [
        range(num_steps // size * size - size, num_steps // size * size)
        for size in sizes
    ]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its files intact.
    """
    table_name = f"key_index_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
