"""Queries over the bronze bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.plans import bronze
from fraudlake.sources.tables import load_table
from fraudlake.storage import create_scratch_folder


def enriched_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enriched object against version 2 of the record schema."""
    return bronze.check_enriched_schema(_load_bronze_writes(spark, data_dir))


def bronze_upgrade_to_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade enriched records with the risk score, label and high-value flag required downstream."""
    return bronze.upgrade_enriched(
        _load_bronze_writes(spark, data_dir),
        create_scratch_folder(spark, "enriched-v2"),
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the current object versions of all lanes into one table partitioned by lane and date."""
    return bronze.compact(
        _load_bronze_writes(spark, data_dir), create_scratch_folder(spark, "compacted")
    ).drop("written_at")


def bronze_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in each lane."""
    return bronze.profile_schema(_load_bronze_writes(spark, data_dir))


def alert_lane_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-scoring events without an alert, and alerts without a matching event."""
    return bronze.reconcile_alerts(_load_bronze_writes(spark, data_dir))


def manifest_backlog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, pending and missing objects per date partition against the incremental load manifest."""
    return bronze.audit_backlog(
        _load_bronze_writes(spark, data_dir),
        load_table(spark, data_dir, "processed_files"),
    )


def _load_bronze_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bronze_objects")
