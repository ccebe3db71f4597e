"""Jobs that train logistic regression fraud models and save them as model versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.features import (
    SERVING_FEATURES,
    TRAINING_FEATURES,
    TRAINING_PROFILE,
    build_serving_features,
)
from fraudlake.functions.scoring import risk_decision
from fraudlake.functions.times import time_literal
from fraudlake.ml.grouped_logistic import fit_per_group, fit_per_prefix
from fraudlake.ml.logistic import Fit, fit_points, usable_rows, weighted_points
from fraudlake.ml.models import DEFAULT_VERSION, ModelStore, log_loss, with_metadata
from fraudlake.operators.joins import lookup_join
from fraudlake.sources.tables import overwrite_table, require_columns
from fraudlake.storage import materialize

# The upstream high-value flag is almost entirely determined by the amount; confirmed fraud comes from reviews.
SILVER_LABEL = "is_high_value"
REVIEW_LABEL = "is_fraud"
COUNTRY_FEATURES = ("amount", "velocity_10min", "device_risk_score")
POINT_SCHEMA = "amount double, device_risk_score double, country_risk_flag double, label double, weight bigint"


def build_silver_points(
    silver_df: DataFrame, label_col: str = SILVER_LABEL, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert the valid silver rows to weighted points of the three training features."""
    require_columns(
        silver_df, ["amount", "device_type", "country", label_col], "silver"
    )
    valid_df = usable_rows(
        silver_df.withColumns(TRAINING_PROFILE.features()), TRAINING_FEATURES, label_col
    )
    return weighted_points(valid_df, TRAINING_FEATURES, label_col, keys)


def extend_points(points_df: DataFrame, new_silver_df: DataFrame) -> DataFrame:
    """Merge new rows into the output of :func:`build_silver_points`, so retraining need not rescan all of silver."""
    combined_df = points_df.unionByName(build_silver_points(new_silver_df))
    return combined_df.groupBy(*TRAINING_FEATURES, "label").agg(
        F.sum("weight").alias("weight")
    )


def train_fraud_model(
    silver_df: DataFrame,
    store: ModelStore,
    version: str = DEFAULT_VERSION,
    label_col: str = SILVER_LABEL,
) -> Fit:
    """Fit the three-feature model on the full silver table and save it with its metadata."""
    fit = fit_points(build_silver_points(silver_df, label_col), TRAINING_FEATURES)
    store.save(fit.as_model(version, "training"))
    return fit


def train_serving_model(
    cases_df: DataFrame,
    store: ModelStore,
    version: str,
    holdout_period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Fit and save the five-feature serving model on confirmed fraud, then score a holdout of the latest cases."""
    valid_df = usable_rows(
        cases_df.withColumns(build_serving_features()), SERVING_FEATURES, REVIEW_LABEL
    )
    max_occurred_at = valid_df.agg(F.max("occurred_at")).first()[0]
    is_holdout = F.col("occurred_at") > time_literal(max_occurred_at) - F.lit(
        holdout_period
    )
    points_df = weighted_points(
        valid_df.filter(~is_holdout), SERVING_FEATURES, REVIEW_LABEL
    )
    store.save(fit_points(points_df, SERVING_FEATURES).as_model(version, "serving"))

    probability = store.load(version).probability(
        {name: F.col(name) for name in SERVING_FEATURES}
    )
    scored_df = valid_df.filter(is_holdout).select(
        "case_id", REVIEW_LABEL, probability.alias("probability")
    )
    return scored_df.withColumn("decision", risk_decision("probability"))


def refit_weekly(silver_df: DataFrame, store: ModelStore) -> DataFrame:
    """For each week, train on all earlier weeks, save the model as ``week-<Monday>`` and evaluate it on that week."""
    load_date = F.col("loaded_at").cast("date")
    weekly_df = silver_df.withColumn(
        "week_start", F.date_sub(load_date, F.weekday(load_date))
    )
    points_df = materialize(build_silver_points(weekly_df, keys=["week_start"]))

    next_week = F.lead("week_start").over(Window.orderBy("week_start"))
    weeks_df = materialize(
        points_df.select("week_start")
        .distinct()
        .withColumn("next_week", next_week)
        .dropna()
    )
    prefix_fits_df = fit_per_prefix(
        points_df, "week_start", TRAINING_FEATURES, wanted=weeks_df
    )
    fits_df = (
        prefix_fits_df.join(weeks_df, "week_start")
        .drop("week_start")
        .withColumnRenamed("next_week", "week_start")
    )
    version = F.concat(F.lit("week-"), F.col("week_start").cast("string")).alias(
        "model_version"
    )
    store.save_rows(
        with_metadata(
            fits_df.select(version, "weights", "intercept"),
            TRAINING_FEATURES,
            "training",
        )
    )

    weights = [F.col("weights")[index] for index in range(len(TRAINING_FEATURES))]
    margin = sum(
        (weight * F.col(name) for name, weight in zip(TRAINING_FEATURES, weights)),
        F.col("intercept"),
    )
    total_loss = F.sum(F.col("weight") * log_loss(margin, F.col("label") == 1))
    return (
        lookup_join(points_df, fits_df, ["week_start"], "inner")
        .groupBy("week_start", "rows", "intercept", "weights")
        .agg(
            F.sum("weight").alias("test_rows"),
            (total_loss / F.sum("weight")).alias("test_log_loss"),
        )
        .select(
            "week_start",
            F.col("rows").alias("train_rows"),
            "test_rows",
            "intercept",
            *[
                weight.alias(f"{name}_weight")
                for name, weight in zip(("amount", "device", "country"), weights)
            ],
            "test_log_loss",
        )
    )


def fit_country_models(cases_df: DataFrame, location: str) -> DataFrame:
    """Fit and save a model of confirmed fraud for every country that has both label classes."""
    valid_df = usable_rows(
        cases_df.dropna(subset="country").withColumns(build_serving_features()),
        COUNTRY_FEATURES,
        REVIEW_LABEL,
    )
    points_df = weighted_points(valid_df, COUNTRY_FEATURES, REVIEW_LABEL, ["country"])
    fits_df = fit_per_group(points_df, "country", COUNTRY_FEATURES)
    return overwrite_table(
        with_metadata(fits_df, COUNTRY_FEATURES, "serving"), location
    )
