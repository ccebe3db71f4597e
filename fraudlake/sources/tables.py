"""Schemas of the lake's input tables, and general helpers for reading and writing tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlake.errors import MissingColumnsError, StorageError
from fraudlake.functions.values import explode_records
from fraudlake.storage import escape_glob, exists, has_glob_match

SCHEMAS = {
    "card_events": """ingest_id bigint, received_at timestamp_ntz, event_id string, user_id string,
        amount double, device_type string, country string, event_ts timestamp_ntz""",
    "topic_messages": """partition_id bigint, msg_offset bigint, msg_key string, payload binary,
        arrived_at timestamp_ntz""",
    "bronze_objects": "version_id bigint, object_key string, written_at timestamp_ntz, body string",
    "processed_files": "object_key string",
    "silver_events": """event_id string, user_id string, amount double, device_type string, country string,
        event_time string, risk_score double, is_high_value boolean, loaded_at timestamp_ntz""",
    "silver_appends": """event_id string, user_id string, amount double, device_type string, country string,
        event_time string, risk_score double, is_high_value boolean, loaded_at timestamp_ntz""",
    "score_requests": """request_id bigint, user_id string, amount double, device_type string, country string,
        velocity_10min int, requested_at timestamp_ntz""",
    "labelled_events": """case_id bigint, user_id string, amount double, device_type string, country string,
        velocity_10min int, occurred_at timestamp_ntz, is_fraud boolean""",
    "metric_samples": """consumer_name string, metric_name string, label_value string,
        scraped_at timestamp_ntz, reading double""",
    "offset_snapshots": """consumer_group string, partition_no int, sampled_at timestamp_ntz,
        committed_offset bigint, end_offset bigint""",
    "model_versions": """model_version string, model_name string, trained_at timestamp_ntz,
        features array<string>, weights array<double>, intercept double""",
    "risk_lookups": "field_name string, field_value string, weight double, updated_at timestamp_ntz",
    "ingest_traces": """trace_id bigint, consumer_name string, outcome string, received_at timestamp_ntz,
        processed_at timestamp_ntz, finished_at timestamp_ntz,
        uploads array<struct<lane: string, started_at: timestamp_ntz, ended_at: timestamp_ntz, error_type: string>>""",
}

# By default Spark's JSON writer truncates timestamps to milliseconds.
_FORMAT_OPTIONS = {"json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}}
_TABLE_ENTRY_GLOB = "{_SUCCESS,_temporary,_delta_log,part-*,*=*}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MISSING_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``location`` with the declared schema of an input table."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(source_name, missing)
    return df


def create_literal_df(spark: SparkSession, *records: Mapping[str, object]) -> DataFrame:
    """Create a small DataFrame from literal records without starting Python workers."""
    return spark.range(1, numPartitions=1).select(explode_records(*records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type])
    )


def read_or_empty(
    spark: SparkSession, location: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read a table with the given schema and column order, or return an empty DataFrame if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, location):
        return create_empty_df(spark, struct_type)
    reader = spark.read.format(fmt).options(**_FORMAT_OPTIONS.get(fmt, {}))
    return reader.schema(struct_type).load(location).select(*struct_type.names)


def read_partitions(location: str, schema: str, dates_df: DataFrame) -> DataFrame:
    """Read only the partitions named by the single column of ``dates_df``, without listing any others.

    The distinct dates are collected to the driver. They are bounded by the date range, regardless of row count.
    """
    spark, [partition_column], struct_type = (
        dates_df.sparkSession,
        dates_df.columns,
        StructType.fromDDL(schema),
    )
    partition_values = (
        dates_df.distinct()
        .select(
            F.coalesce(F.col(partition_column).cast("string"), F.lit(_NULL_PARTITION))
        )
        .collect()
    )
    folders = [f"{location}/{partition_column}={value}" for [value] in partition_values]
    existing_folders = [
        escape_glob(folder) for folder in folders if exists(spark, folder)
    ]
    if not existing_folders:
        return create_empty_df(spark, struct_type)
    return (
        spark.read.schema(struct_type)
        .option("basePath", location)
        .parquet(*existing_folders)
        .select(*struct_type.names)
    )


def read_if_exists(
    spark: SparkSession, location: str, fmt: str = "parquet"
) -> DataFrame | None:
    """Read a table with its stored schema, or return None if the location is missing or has no files."""
    try:
        return (
            spark.read.format(fmt).load(location) if exists(spark, location) else None
        )
    except AnalysisException as error:
        if error.getCondition() in _MISSING_DATA_ERRORS:
            return None
        raise


def read_mixed_parquet(
    spark: SparkSession, location: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read all ``.parquet`` files in a folder, merging schemas by column name. Missing columns are null."""
    df = spark.read.options(mergeSchema=True, pathGlobFilter="*.parquet").parquet(
        location
    )
    return require_columns(df, required, location)


def require_replaceable(
    spark: SparkSession, location: str, expected_glob: str = _TABLE_ENTRY_GLOB
) -> None:
    """Raise if a non-empty folder contains no previous output, so that a mistyped path cannot wipe other data."""
    if not has_glob_match(spark, location, expected_glob) and has_glob_match(
        spark, location, "*"
    ):
        raise StorageError(
            f"{location} is neither empty nor an earlier result, so it is not replaced"
        )


def overwrite_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Overwrite an entire table and return it as read back from storage."""
    require_replaceable(df.sparkSession, location)
    _build_writer(df, partition_by, fmt).save(
        location, mode="overwrite", partitionOverwriteMode="static"
    )
    return read_or_empty(df.sparkSession, location, df.schema, fmt)


def overwrite_partitions(
    df: DataFrame, location: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _build_writer(df, partition_by, fmt).save(
        location, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small output files. Spark splits skewed partitions."""
    return df.hint("rebalance", *partition_by)


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], fmt: str
) -> DataFrameWriter:
    return (
        df.write.format(fmt)
        .options(**_FORMAT_OPTIONS.get(fmt, {}))
        .partitionBy(*partition_by)
    )
