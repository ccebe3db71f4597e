"""Queries that build, clean and validate the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.times import DATE_PARTITION_COLUMNS
from fraudlake.plans import quality, silver, silver_history, silver_loads
from fraudlake.sources.tables import load_table, overwrite_table
from fraudlake.sources.versions import publish_version
from fraudlake.storage import create_scratch_folder


def silver_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all enriched bronze objects, producing one typed row per event."""
    output_dir = create_scratch_folder(spark, "silver")
    bronze_writes = load_table(spark, data_dir, "bronze_objects")
    return silver.rebuild_silver(
        bronze_writes, f"{output_dir}/events", f"{output_dir}/unreadable"
    ).select(*silver.EVENT_COLUMNS)


def silver_rebuild_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze writes with silver rows by counting the rows removed at each rebuild step."""
    return silver.compute_rebuild_funnel(load_table(spark, data_dir, "bronze_objects"))


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bronze objects not listed in ``processed_files`` and return the appended rows."""
    output_dir = create_scratch_folder(spark, "silver")
    silver_loads.mark_loaded(
        load_table(spark, data_dir, "processed_files"),
        f"{output_dir}/checkpoint",
        number=0,
    )
    bronze_writes = load_table(spark, data_dir, "bronze_objects")
    return silver_loads.load_new_objects(
        bronze_writes,
        f"{output_dir}/events",
        f"{output_dir}/checkpoint",
        f"{output_dir}/unreadable",
    )


def silver_upsert_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze events into a copy of silver, so that resent events replace their existing rows."""
    output_dir = create_scratch_folder(spark, "silver")
    publish_version(
        _load_silver(spark, data_dir).select(*silver.EVENT_COLUMNS),
        f"{output_dir}/events",
    )
    source = silver.extract_bronze_events(load_table(spark, data_dir, "bronze_objects"))
    return silver.upsert_silver(
        source, f"{output_dir}/events", f"{output_dir}/unidentified"
    )


def silver_history_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of silver across hourly rebuilds, with one validity period per event version."""
    history = silver_history.build_event_history(
        load_table(spark, data_dir, "bronze_objects")
    )
    return overwrite_table(history, create_scratch_folder(spark, "history"))


def silver_dedup_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver across incremental loads, keeping the earliest loaded row for each event."""
    return overwrite_table(
        silver.deduplicate_across_loads(_load_silver(spark, data_dir)),
        create_scratch_folder(spark, "silver"),
    )


def silver_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver partitioned by event date and return each row's event time and partition path."""
    partitioned = silver.rewrite_by_event_date(
        _load_silver(spark, data_dir), create_scratch_folder(spark, "silver")
    )
    partition_path = F.when(
        F.col("event_ts").isNotNull(),
        F.format_string("year=%s/month=%s/day=%s", *DATE_PARTITION_COLUMNS),
    )
    return partitioned.select(
        "event_id", "event_time", "event_ts", partition_path.alias("folder")
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count for each data quality rule and whether the quality gate passes."""
    return quality.build_gate_report(_load_silver(spark, data_dir))


def silver_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid and duplicate rows introduced by each load."""
    return quality.compute_quality_by_load(_load_silver(spark, data_dir))


def silver_missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which the hourly load added no rows, leaving gold and the models stale."""
    return quality.find_missed_loads(_load_silver(spark, data_dir))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_events")
