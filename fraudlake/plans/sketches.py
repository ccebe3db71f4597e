"""Approximate reports built on mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.scoring import is_high_value
from fraudlake.functions.values import has_text, is_finite

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of user IDs per day and country."""
    return (
        transactions.filter(has_text("user_id"))
        .groupBy(F.col("received_at").cast("date").alias("received_date"), "country")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users per country from :func:`build_daily_user_sketches` output."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("age") == 0
    return (
        exploded.groupBy(
            F.date_add("received_date", "age").alias("received_date"), "country"
        )
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.col("events").isNotNull())
    )


def estimate_amount_quantiles(silver: DataFrame) -> DataFrame:
    """Return the exact share of high-value payments and approximate p50, p90 and p99 amounts per country."""
    summary = (
        silver.filter(is_finite("amount") & (F.col("amount") > 0))
        .groupBy("country")
        .agg(
            F.count("*").alias("amounts"),
            (F.count_if(is_high_value()) / F.count("*")).alias("share_from_300"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    estimates = {
        name: F.col("quantiles")[index]
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    return summary.withColumns(estimates).drop("quantiles")
