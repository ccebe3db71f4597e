"""Commands that train models and score requests with them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fraudlake.ml import forest, training
from fraudlake.ml.encoding import profile_columns, write_encoded
from fraudlake.ml.forest import Forest, ForestSettings, TrainingSet
from fraudlake.ml.models import DEFAULT_VERSION, ModelStore
from fraudlake.operators.split import with_subset
from fraudlake.plans.serving import score_requests, get_valid_requests
from fraudlake.plans.silver import read_silver
from fraudlake.sources.tables import read_table, overwrite_table
from fraudlake.sources.training_files import FileFormat, read_training_file

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    silver: str,
    models: str,
    label: str = training.SILVER_LABEL,
    version: str = DEFAULT_VERSION,
) -> None:
    """Train the logistic regression fraud model on all of silver and save it under the given version."""
    fit_result = training.train_fraud_model(
        read_silver(spark, silver), ModelStore(spark, models), version, label
    )
    log.info("Saved %s, trained on %d rows", version, fit_result.rows)


def train_weekly(spark: SparkSession, silver: str, models: str, output: str) -> None:
    """Save a model version per week, trained on earlier weeks, and write its evaluation metrics for that week."""
    silver_df = read_silver(spark, silver, required=["loaded_at"])
    overwrite_table(training.refit_weekly(silver_df, ModelStore(spark, models)), output)


def train_serving(
    spark: SparkSession, labelled: str, models: str, version: str, output: str
) -> None:
    """Train a model version on confirmed-fraud labels and the five serving features; score the held-out last week."""
    labelled_df = read_training_file(spark, labelled, training.REVIEW_LABEL)
    overwrite_table(
        training.train_serving_model(labelled_df, ModelStore(spark, models), version),
        output,
    )


def train_countries(spark: SparkSession, labelled: str, output: str) -> None:
    """Fit one logistic regression model per country on confirmed-fraud labels."""
    training.fit_country_models(
        read_training_file(spark, labelled, training.REVIEW_LABEL), output
    )


def score(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    version: str = DEFAULT_VERSION,
) -> None:
    """Block or allow each request using a saved logistic regression model, and quarantine invalid requests."""
    score_requests(
        read_table(spark, requests, "score_requests"),
        ModelStore(spark, models).load(version),
        output,
    )


def split(
    spark: SparkSession,
    labelled: str,
    target: str,
    key: str,
    output: str,
    test_size: float = ForestSettings.test_size,
    seed: int = ForestSettings.seed,
) -> None:
    """Deterministically split labelled rows into training and test sets of exact sizes."""
    labelled_df = read_training_file(spark, labelled, target).dropna(subset=target)
    overwrite_table(
        with_subset(labelled_df, [key], test_size, seed), output, ["subset"]
    )


def encode(
    spark: SparkSession,
    labelled: str,
    target: str,
    key: str,
    output: str,
    exclude: Sequence[str] = (),
) -> None:
    """One-hot encode the string columns of labelled rows, and save the encoding for reuse on new data."""
    write_encoded(
        read_training_file(spark, labelled, target), target, key, output, exclude
    )


def profile_input(
    spark: SparkSession,
    labelled: str,
    target: str,
    output: str,
    input_format: FileFormat | None = None,
) -> None:
    """Profile a labelled file, writing each column's role in a random forest and its feature count."""
    overwrite_table(
        profile_columns(
            read_training_file(spark, labelled, target, input_format), target
        ),
        output,
    )


def train_forest(
    spark: SparkSession,
    labelled: str,
    target: str,
    model: str,
    key: str | None = None,
    exclude: Sequence[str] = (),
    test_size: float = ForestSettings.test_size,
    seed: int = ForestSettings.seed,
    trees: int = ForestSettings.trees,
    max_depth: int = ForestSettings.max_depth,
    max_training_rows: int = ForestSettings.max_training_rows,
    input_format: FileFormat | None = None,
) -> None:
    """Train a random forest on any labelled file, evaluate it on the test set, and save it with its encoding."""
    settings = ForestSettings(trees, max_depth, seed, test_size, max_training_rows)
    labelled_df = read_training_file(spark, labelled, target, input_format)
    forest.train_forest(
        TrainingSet.prepare(labelled_df, target, key, exclude, settings),
        model,
        settings,
    )


def search_forest(
    spark: SparkSession,
    labelled: str,
    target: str,
    model: str,
    output: str,
    key: str | None = None,
    exclude: Sequence[str] = (),
    max_training_rows: int = ForestSettings.max_training_rows,
    input_format: FileFormat | None = None,
) -> None:
    """Grid search tree count and depth, evaluating on held-out rows; write the results and save the best model."""
    settings = ForestSettings(max_training_rows=max_training_rows)
    dataset = TrainingSet.prepare(
        read_training_file(spark, labelled, target, input_format),
        target,
        key,
        exclude,
        settings,
    )
    overwrite_table(forest.search_settings(dataset, model, base=settings), output)


def score_forest(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Block or allow each valid request using a saved random forest."""
    valid_df = get_valid_requests(read_table(spark, requests, "score_requests"))
    forest.answer_requests(Forest.load(spark, model), valid_df, output)
