"""Gold: business metrics per country, per day and per user, built from silver."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.functions.scoring import is_high_risk
from fraudlake.functions.times import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    date_from_partitions,
    parse_event_time,
    time_literal,
)
from fraudlake.functions.values import (
    has_text,
    is_finite,
    is_true,
    alias_columns,
    nan_as_null,
    null_as_zero,
)
from fraudlake.sources.tables import (
    rebalance_by_partition,
    create_empty_df,
    read_partitions,
    read_or_empty,
    overwrite_partitions,
    require_columns,
)
from fraudlake.sources.versions import publish_version, read_current
from fraudlake.storage import materialize

log = logging.getLogger(__name__)

# Additive measures from which the metrics are derived. Unlike averages, they can be re-aggregated.
_ADDITIVE_COLUMNS = (
    "total_amount",
    "transaction_count",
    "risk_sum",
    "risk_count",
    "high_value_count",
)
_COUNTRY_SCHEMA = """country string, total_amount double, transaction_count bigint, avg_risk_score double,
    high_value_count bigint"""
_SNAPSHOT_SCHEMA = f"{_COUNTRY_SCHEMA}, year string, month string, day string"
_DAILY_SCHEMA = f"event_date date, {_COUNTRY_SCHEMA}, risk_sum double, risk_count bigint, loads array<timestamp_ntz>"


def metrics() -> dict[str, Column]:
    """Return the gold metrics as aggregate expressions over silver rows."""
    return {
        "total_amount": F.sum("amount"),
        "transaction_count": F.count("event_id"),
        "avg_risk_score": F.avg("risk_score"),
        "high_value_count": F.count_if("is_high_value"),
    }


def compute_country_metrics(
    silver: DataFrame, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Compute the metrics per country, including null. ``high_value_count`` is null if all flags are null."""
    high_value_count = F.sum(F.col("is_high_value").cast("int"))
    return silver.groupBy(*keys).agg(
        *alias_columns({**metrics(), "high_value_count": high_value_count})
    )


def rebuild_gold(
    spark: SparkSession, silver_location: str, gold_location: str, fmt: str = "parquet"
) -> DataFrame | None:
    """Atomically replace and return the country table. If silver is empty or missing, keep it and return None."""
    try:
        silver = read_current(spark, silver_location, fmt)
        if silver is None or silver.isEmpty():
            log.warning("Silver at %s is empty; gold stays as it is", silver_location)
            return None
        return publish_version(compute_country_metrics(silver), gold_location, fmt)
    except Exception:
        log.exception("Building gold from %s failed", silver_location)
        raise


def read_gold(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read the country table, or return an empty DataFrame if it has never been built."""
    return read_current(spark, location, fmt) or create_empty_df(spark, _COUNTRY_SCHEMA)


def write_snapshot(silver: DataFrame, location: str, run_date: date) -> None:
    """Write country metrics for all rows loaded through ``run_date``, overwriting only that date's partition.

    Silver from a full rebuild has no ``loaded_at`` column, so all of its rows are included.
    """
    if "loaded_at" in silver.columns:
        next_midnight = datetime.combine(run_date + timedelta(days=1), time.min)
        silver = silver.filter(F.col("loaded_at") < time_literal(next_midnight))
    sums = (
        _replace_nan_with_null(silver.dropna(subset="country"))
        .groupBy("country")
        .agg(*_partial_aggregates())
    )
    _write_snapshot_partitions(sums.withColumn("run_date", F.lit(run_date)), location)


def backfill_snapshots(silver: DataFrame, location: str) -> date | None:
    """Write a snapshot for every load date in a single scan of silver, and return the latest date."""
    dated = silver.withColumn("load_date", F.col("loaded_at").cast("date"))
    daily = materialize(
        _replace_nan_with_null(dated)
        .groupBy("load_date", "country")
        .agg(*_partial_aggregates())
    )
    run_dates = daily.select(F.col("load_date").alias("run_date"))
    last_date = daily.agg(F.max("load_date")).first()[0]

    # Each country has at most one row per day. Forward-fill its running totals until its next load date.
    country_window = Window.partitionBy("country").orderBy("load_date")
    valid_until = F.coalesce(
        F.date_sub(F.lead("load_date").over(country_window), 1), F.lit(last_date)
    )
    running_totals = daily.dropna(subset="country").withColumns(
        {
            "valid_until": valid_until,
            **{name: F.sum(name).over(country_window) for name in _ADDITIVE_COLUMNS},
        }
    )
    forward_filled = running_totals.withColumn(
        "run_date", F.explode(F.sequence("load_date", "valid_until"))
    )
    _write_snapshot_partitions(
        forward_filled.join(run_dates, "run_date", "left_semi"), location
    )
    return last_date


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read all snapshots with their ``run_date``."""
    snapshots = read_or_empty(spark, location, _SNAPSHOT_SCHEMA)
    return snapshots.select(
        date_from_partitions().alias("run_date"), "country", *metrics()
    )


def compute_event_day_rollup(silver: DataFrame) -> DataFrame:
    """Roll up the metrics by event date, country and device. ``depth`` is the number of active grouping keys."""
    keys = ("event_date", "country", "device_type")
    depth = len(keys) - sum(F.grouping(key).cast("int") for key in keys)
    # Pre-aggregate at the finest grain so the rollup does not replicate every input row per level.
    pre_aggregated = _with_event_date(silver).groupBy(*keys).agg(*_partial_aggregates())
    return (
        pre_aggregated.rollup(*keys)
        .agg(depth.alias("depth"), *_merge_partial_aggregates())
        .select("depth", *keys, *_metrics_from_sums())
    )


def merge_loads(new_rows: DataFrame, location: str) -> None:
    """Merge complete silver loads, in any order, into daily country metrics partitioned by event date.

    The merge is idempotent: each row tracks the loads it already includes, and those are skipped
    on a rerun. Only partitions with new data are overwritten.
    """
    require_columns(new_rows, ["loaded_at"], "silver")
    join_key = F.struct("event_date", "country").alias("group")
    incoming = materialize(
        _with_event_date(new_rows)
        .groupBy("event_date", "country", "loaded_at")
        .agg(*_partial_aggregates())
    )
    existing = read_partitions(location, _DAILY_SCHEMA, incoming.select("event_date"))
    new_loads = (
        incoming.select("*", join_key)
        .join(existing.select(join_key, "loads"), "group", "left")
        .filter(~is_true(F.array_contains("loads", F.col("loaded_at"))))
        .withColumn("loads", F.array("loaded_at"))
    )
    merged = (
        existing.unionByName(new_loads, allowMissingColumns=True)
        .groupBy("event_date", "country")
        .agg(
            *_merge_partial_aggregates(),
            F.sort_array(F.flatten(F.collect_list("loads"))).alias("loads"),
            F.count("loaded_at").alias("fresh_loads"),
        )
        .withColumn(
            "fresh_loads", F.sum("fresh_loads").over(Window.partitionBy("event_date"))
        )
    )
    changed = merged.filter(F.col("fresh_loads") > 0).drop("fresh_loads")
    overwrite_partitions(
        changed.select("*", _avg_risk_score()), location, ["event_date"]
    )


def read_daily_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily country metrics written by :func:`merge_loads`, with their first and last load times."""
    load_times = {
        "first_loaded_at": F.array_min("loads"),
        "last_loaded_at": F.array_max("loads"),
    }
    return (
        read_or_empty(spark, location, _DAILY_SCHEMA)
        .withColumns(load_times)
        .drop("risk_sum", "risk_count", "loads")
    )


def build_user_profiles(silver: DataFrame) -> DataFrame:
    """Compute spending, risk, country count and most frequent device per user from valid payments."""
    payments = silver.filter(
        has_text("user_id") & is_finite("amount") & (F.col("amount") > 0)
    )
    payments = payments.filter(
        F.col("event_id").isNotNull() & F.col("country").isNotNull()
    )
    payments = payments.withColumn(
        "risk_score", F.when(is_finite("risk_score"), F.col("risk_score"))
    )

    per_device = payments.groupBy("user_id", "device_type").agg(
        *_partial_aggregates(),
        F.max("amount").alias("max_amount"),
        F.count_if(is_high_risk("risk_score")).alias("high_risk"),
    )
    device_sort_key = F.when(
        F.col("device_type").isNotNull(),
        F.struct(-F.col("transaction_count"), "device_type"),
    )
    per_user = per_device.groupBy("user_id").agg(
        *_merge_partial_aggregates(),
        F.max("max_amount").alias("max_amount"),
        F.sum("high_risk").alias("high_risk_count"),
        F.min_by("device_type", device_sort_key).alias("usual_device"),
    )
    distinct_counts = payments.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("country").alias("countries"),
    )
    return per_user.join(distinct_counts, "user_id").select(
        "user_id",
        "transaction_count",
        "distinct_events",
        "total_amount",
        "max_amount",
        _avg_risk_score(),
        "high_risk_count",
        "high_value_count",
        "countries",
        "usual_device",
    )


def _partial_aggregates() -> list[Column]:
    aggregates = {
        **metrics(),
        "risk_sum": F.sum("risk_score"),
        "risk_count": F.count("risk_score"),
    }
    return [aggregates[name].alias(name) for name in _ADDITIVE_COLUMNS]


def _merge_partial_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]


def _avg_risk_score() -> Column:
    return F.try_divide("risk_sum", "risk_count").alias("avg_risk_score")


def _metrics_from_sums() -> list[Column | str]:
    return ["total_amount", "transaction_count", _avg_risk_score(), "high_value_count"]


def _with_event_date(silver: DataFrame) -> DataFrame:
    return silver.withColumn("event_date", parse_event_time("event_time").cast("date"))


def _replace_nan_with_null(silver: DataFrame) -> DataFrame:
    return silver.withColumns(
        {name: nan_as_null(name) for name in ("amount", "risk_score")}
    )


def _write_snapshot_partitions(sums: DataFrame, location: str) -> None:
    filled = sums.withColumn("total_amount", null_as_zero("total_amount"))
    snapshots = filled.select(
        "country",
        *_metrics_from_sums(),
        *alias_columns(date_partition_columns("run_date")),
    )
    overwrite_partitions(
        rebalance_by_partition(snapshots, DATE_PARTITION_COLUMNS),
        location,
        DATE_PARTITION_COLUMNS,
    )
