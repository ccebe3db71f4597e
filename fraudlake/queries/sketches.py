"""Approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.plans import sketches
from fraudlake.sources.tables import load_table, overwrite_table
from fraudlake.storage import create_scratch_folder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users per country from stored sketches."""
    daily_sketches = sketches.build_daily_user_sketches(
        load_table(spark, data_dir, "card_events")
    )
    return sketches.estimate_active_users(
        overwrite_table(daily_sketches, create_scratch_folder(spark, "user-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per country to check whether a single high-value threshold suits all countries."""
    return sketches.estimate_amount_quantiles(
        load_table(spark, data_dir, "silver_events")
    )
