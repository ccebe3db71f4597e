"""Queries that score requests with the saved models and evaluate those models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.functions.features import build_serving_features
from fraudlake.functions.scoring import is_high_risk
from fraudlake.ml import evaluation
from fraudlake.ml.models import ModelStore
from fraudlake.plans import serving
from fraudlake.sources.tables import load_table, overwrite_table, table_path
from fraudlake.storage import create_scratch_folder


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the live model version, and block or allow it."""
    model = _get_model_store(spark, data_dir).load()
    return serving.score_requests(
        _load_requests(spark, data_dir),
        model,
        create_scratch_folder(spark, "responses"),
    )


def linear_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's fallback score using only amount and velocity."""
    return serving.compute_linear_scores(_load_requests(spark, data_dir))


def serving_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each request's five serving features alongside their training equivalents."""
    return overwrite_table(
        serving.build_feature_table(_load_requests(spark, data_dir)),
        create_scratch_folder(spark, "features"),
    )


def request_velocity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's reported velocity with the point-in-time velocity computed from transactions."""
    return serving.compute_observed_velocity(
        _load_requests(spark, data_dir), load_table(spark, data_dir, "card_events")
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how training-serving skew in two feature definitions affects scores and decisions."""
    return serving.compute_feature_skew(
        _load_requests(spark, data_dir), _get_model_store(spark, data_dir).load()
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decisions of each saved model version with those of the live version."""
    return serving.compare_versions(
        _load_requests(spark, data_dir), _get_model_store(spark, data_dir)
    )


def amount_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of request amounts from the training distribution."""
    return serving.compute_amount_drift(
        _load_requests(spark, data_dir), load_table(spark, data_dir, "silver_events")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for the live model's block decisions on reviewed cases."""
    is_blocked = is_high_risk(
        _get_model_store(spark, data_dir).load().probability(build_serving_features())
    )
    cases = evaluation.reviewed_cases(
        _load_labelled_events(spark, data_dir)
    ).withColumn("blocked", is_blocked)
    return evaluation.classification_report(cases, "is_fraud", "blocked")


def block_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and detected fraud amount at every possible block threshold."""
    return evaluation.threshold_curve(
        _load_labelled_events(spark, data_dir), _get_model_store(spark, data_dir).load()
    )


def rule_versus_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the rule-based scores and each saved model rank fraud above legitimate payments."""
    return evaluation.rank_scorers(
        _load_labelled_events(spark, data_dir),
        _get_model_store(spark, data_dir).load_all(),
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "score_requests")


def _load_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_events")


def _get_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, table_path(data_dir, "model_versions"))
