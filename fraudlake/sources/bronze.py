"""The bronze layer: JSON records in three lanes, partitioned by ``year=/month=/day=``.

Jobs read bronze as a write log with the columns ``object_key``, ``written_at``, ``version_id`` and ``body``.
The same log can be read from four physical layouts; see :func:`read_bronze`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.errors import StorageError
from fraudlake.functions.times import (
    DATE_PARTITION_COLUMNS,
    date_from_partitions,
    timestamp_to_ntz,
)
from fraudlake.operators.dedup import last_per_key
from fraudlake.operators.json_records import compute_once
from fraudlake.sources.tables import read_if_exists, read_table, require_columns
from fraudlake.storage import find, has_glob_match

ENRICHED, FRAUD_ALERTS, DEAD_LETTERS = LANES = ("enriched", "fraud_alerts", "dlq")
WRITE_ORDER = ("written_at", "version_id")

Layout = Literal["log", "objects", "lines", "upgraded"]

_SUFFIX = ".json"
_LINE_SCHEMA = "body string, year int, month int, day int"
_UPGRADED_SCHEMA = "object_key string, written_at timestamp_ntz, record string"
_LINE_IDENTITY_SCHEMA = (
    "event_id string, arrived_at timestamp_ntz, partition_id bigint, msg_offset bigint"
)


def lane_prefix(lane: str) -> str:
    """Return the object key prefix for a lane."""
    return f"bronze/{lane}/"


def in_lanes(*lanes: str) -> Column:
    """Return a predicate that ``object_key`` is a JSON object in one of the lanes. Supports predicate pushdown."""
    key = F.col("object_key")
    return reduce(
        Column.__or__, [key.startswith(lane_prefix(lane)) for lane in lanes]
    ) & key.endswith(_SUFFIX)


def lane_from_key() -> Column:
    """Extract the lane name from ``object_key``."""
    return F.split_part("object_key", F.lit("/"), F.lit(2))


def key_within_lane() -> Column:
    """Return ``object_key`` without its lane prefix."""
    return F.get(F.split("object_key", "/", 3), 2)


def get_current_objects(writes_df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest write for each object key, excluding keys whose latest write is a deletion."""
    latest_df = last_per_key(writes_df, ["object_key"], WRITE_ORDER, count_as)
    return latest_df.filter(F.col("body").isNotNull())


def get_enriched_objects(writes_df: DataFrame) -> DataFrame:
    """Return the current objects in the enriched lane."""
    return get_current_objects(writes_df.filter(in_lanes(ENRICHED)))


def read_lane_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each line of the ``.json`` files under the lane folders, with ``lane``, ``year``, ``month``, ``day``.

    A lane folder may be named ``enriched`` or ``lane=enriched``. Filters on lane and date prune partitions.
    Records are read as text and parsed by ``operators.json_records``, because Spark's JSON reader
    coerces numbers to strings and silently accepts duplicate keys and trailing text.
    """
    reader = spark.read.schema(_LINE_SCHEMA).option("pathGlobFilter", f"*{_SUFFIX}")
    lanes = [
        reader.text(folder).select(
            F.lit(lane).alias("lane"), *DATE_PARTITION_COLUMNS, "body"
        )
        for lane in LANES
        for folder in find(spark, root, f"{{{lane},lane={lane}}}")
    ]
    if not lanes:
        raise StorageError(f"no bronze lane under {root}")
    return reduce(DataFrame.unionByName, lanes)


def read_bronze(
    spark: SparkSession,
    location: str,
    layout: Layout = "log",
    since: date | None = None,
    lanes: Sequence[str] = (ENRICHED,),
) -> DataFrame:
    """Read bronze lanes as a write log. With ``since``, files that contain only earlier writes are skipped.

    * ``log``: a Parquet inventory of a versioned bucket, with overwrites and deletions, or a compacted table.
    * ``objects``: lane folders with one JSON object per file.
    * ``lines``: lane folders of JSON Lines files, as written by the ingest job.
    * ``upgraded``: JSON lines that each wrap a record with its key, as written by the upgrade to version 2.

    Raises an error if the location does not match the layout, so a rebuild cannot mistake it for empty bronze.
    """
    if layout == "lines":
        lines_df = read_lane_lines(spark, location).filter(F.col("lane").isin(*lanes))
        return _lines_to_writes(
            lines_df
            if since is None
            else lines_df.filter(date_from_partitions() >= since)
        )
    read_layout = {
        "log": _read_log,
        "objects": _read_object_files,
        "upgraded": _read_upgraded,
    }[layout]
    writes_df = read_layout(spark, location).filter(in_lanes(*lanes))
    return (
        writes_df
        if since is None
        else writes_df.filter(F.col("written_at") >= F.lit(since).cast("timestamp_ntz"))
    )


def _read_log(spark: SparkSession, location: str) -> DataFrame:
    log_df = read_if_exists(spark, location)
    if log_df is None:
        raise StorageError(f"no log of bronze writes at {location}")
    require_columns(log_df, ["object_key", "body", *WRITE_ORDER], location)
    return read_table(spark, location, "bronze_objects")


def _read_upgraded(spark: SparkSession, location: str) -> DataFrame:
    lines_df = spark.read.json(location, _UPGRADED_SCHEMA, mode="FAILFAST")
    if (
        not has_glob_match(spark, location, f"part-*{_SUFFIX}")
        or not lines_df.limit(1).filter("object_key IS NULL").isEmpty()
    ):
        raise StorageError(f"no upgraded records at {location}")
    return lines_df.selectExpr(
        "0L AS version_id", "object_key", "written_at", "record AS body"
    )


def _read_object_files(spark: SparkSession, root: str) -> DataFrame:
    if not has_glob_match(spark, root, f"{{,bronze/}}{{{','.join(LANES)}}}/year=*"):
        raise StorageError(f"no bronze lane under {root}")
    files_df = spark.read.text(
        root, wholetext=True, pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    # File paths are URIs, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.regexp_extract(
        path, rf"(?s).*/((?:{'|'.join(LANES)})/year=.*)", 1
    )
    return files_df.select(
        F.lit(0).cast("bigint").alias("version_id"),
        F.concat(F.lit("bronze/"), relative_path).alias("object_key"),
        timestamp_to_ntz("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def _lines_to_writes(lines_df: DataFrame) -> DataFrame:
    """Convert each line to a write to its event's object key, so a same-day redelivery overwrites the earlier one."""
    object_name = F.coalesce("record.event_id", F.sha2("body", 256))
    key = F.format_string(
        f"bronze/%s/year=%04d/month=%02d/day=%02d/%s{_SUFFIX}",
        "lane",
        *DATE_PARTITION_COLUMNS,
        object_name,
    )
    write_columns = {
        "version_id": F.struct("record.partition_id", "record.msg_offset"),
        "object_key": key,
        "written_at": F.col("record.arrived_at"),
    }
    return compute_once(
        lines_df.withColumn("record", F.from_json("body", _LINE_IDENTITY_SCHEMA)),
        write_columns,
    ).select(*write_columns, "body")
