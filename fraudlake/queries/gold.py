"""Queries that build the gold layer, standalone or as part of the scheduled run."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake import runs
from fraudlake.functions.times import date_partition_path, time_literal, utc_now
from fraudlake.plans import gold, silver_loads
from fraudlake.sources.bronze import ENRICHED, lane_prefix
from fraudlake.sources.tables import (
    create_literal_df,
    load_table,
    overwrite_table,
    table_path,
)
from fraudlake.storage import create_scratch_folder


def gold_country_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild amount, count, mean risk and high-value count per country from the full silver table."""
    location = create_scratch_folder(spark, "gold")
    gold.rebuild_gold(spark, table_path(data_dir, "silver_events"), location)
    return gold.read_gold(spark, location)


def gold_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a country metrics snapshot for each load date, rerun the latest date and return all snapshots."""
    silver = _load_silver(spark, data_dir)
    location = create_scratch_folder(spark, "snapshots")
    last_date = gold.backfill_snapshots(silver, location)
    if last_date is not None:
        gold.write_snapshot(silver, location, last_date)
    return gold.read_snapshots(spark, location)


def gold_event_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by event date, country and device, including subtotals and the grand total."""
    return overwrite_table(
        gold.compute_event_day_rollup(_load_silver(spark, data_dir)),
        create_scratch_folder(spark, "gold"),
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last 24 hours of loads into the stored daily metrics and report each row's ``merge_action``."""
    silver = _load_silver(spark, data_dir)
    location = create_scratch_folder(spark, "gold")
    cutoff = time_literal(silver.agg(F.max("loaded_at")).first()[0]) - F.lit(
        timedelta(hours=24)
    )
    gold.merge_loads(silver.filter(F.col("loaded_at") <= cutoff), location)
    gold.merge_loads(silver.filter(F.col("loaded_at") > cutoff), location)
    action = (
        F.when(F.col("first_loaded_at") > cutoff, "inserted")
        .when(F.col("last_loaded_at") > cutoff, "updated")
        .otherwise("kept")
    )
    merged = gold.read_daily_metrics(spark, location).withColumn("merge_action", action)
    return merged.drop("first_loaded_at", "last_loaded_at")


def user_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user profiles of spending, risk, countries and most frequent device for alert investigation."""
    return overwrite_table(
        gold.build_user_profiles(_load_silver(spark, data_dir)),
        create_scratch_folder(spark, "profiles"),
    )


def hourly_run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver, quality gate, gold and training steps in order; return one row per step, even on failure."""
    lake = runs.Lake.under(create_scratch_folder(spark, "lake"))
    results = runs.run_hourly(load_table(spark, data_dir, "bronze_objects"), lake)
    return create_literal_df(spark, *map(asdict, results)).withColumn(
        "row_count", F.col("row_count").cast("bigint")
    )


def hourly_run_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly pipeline, quarantining invalid rows instead of failing, and return the gold table."""
    lake = runs.Lake.under(create_scratch_folder(spark, "lake"))
    _require_gold(
        runs.run_hourly(
            load_table(spark, data_dir, "bronze_objects"), lake, quarantine=True
        )
    )
    return gold.read_gold(spark, lake.gold)


def hourly_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed bronze objects in three incremental runs and return the daily gold metrics.

    The runs simulate the last two days of bronze data arriving one day at a time.
    """
    lake = runs.IncrementalLake.under(create_scratch_folder(spark, "lake"))
    silver_loads.mark_loaded(
        load_table(spark, data_dir, "processed_files"), lake.load_checkpoint, number=0
    )
    bronze_writes = load_table(spark, data_dir, "bronze_objects")
    last_day = bronze_writes.agg(F.max("written_at")).first()[0] or utc_now()
    for day in (last_day - timedelta(days=1), last_day):
        in_earlier_partition = F.col("object_key") < lane_prefix(
            ENRICHED
        ) + date_partition_path(day)
        _require_gold(
            runs.run_incremental(bronze_writes.filter(in_earlier_partition), lake)
        )
    _require_gold(runs.run_incremental(bronze_writes, lake))
    return gold.read_daily_metrics(spark, lake.daily_gold).drop(
        "first_loaded_at", "last_loaded_at"
    )


def _require_gold(results: list[runs.StepResult]) -> None:
    """Raise if a step failed, ignoring training failures caused by insufficient silver data.

    Gold is still valid in that case, and the training step still reports its row count.
    """
    *etl_results, training_result = results
    runs.require_success(results if training_result.row_count is None else etl_results)


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_events")
