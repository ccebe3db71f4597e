"""Tests that logistic models reach the same minimum as a reference Newton solver on the same rows."""

import math
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from fraudlake.errors import MissingColumnsError, ModelError, TrainingDataError
from fraudlake.functions.features import SERVING_FEATURES, TRAINING_FEATURES
from fraudlake.ml import newton, training
from fraudlake.ml.models import LogisticModel, ModelStore
from fraudlake.plans.serving import score_requests
from fraudlake.queries import serving, serving_sql, streams, streams_sql
from fraudlake.sources.replay import replay
from fraudlake.sources.tables import load_table
from tests import hostile_tables
from tests.support import (
    START,
    as_dict,
    assert_matches_sql,
    read_rows,
    make_request,
    silver_row,
    table,
)


def compute_log_losses(points, coefficients):
    features = np.array(points, dtype=float)[:, :-1]
    labels = np.array(points, dtype=float)[:, -1]
    return np.logaddexp(
        0, (1 - 2 * labels) * (coefficients[0] + features @ coefficients[1:])
    )


def objective(points, coefficients):
    return (
        compute_log_losses(points, coefficients).sum()
        + np.sum(np.square(coefficients[1:])) / 2
    )


def fit_reference_coefficients(points):
    design_matrix = np.array([(1, *point[:-1]) for point in points])
    labels = np.array([point[-1] for point in points])
    penalty, coefficients = np.diag(
        [0.0] + [1.0] * (design_matrix.shape[1] - 1)
    ), np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + penalty
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ coefficients
        )
        current_objective = objective(points, coefficients)
        trials = (coefficients - step / 2**halvings for halvings in range(40))
        accepted_trial = next(
            (trial for trial in trials if objective(points, trial) < current_objective),
            None,
        )
        if accepted_trial is None:
            break
        coefficients = accepted_trial
    return coefficients


def assert_minimal(points, coefficients):
    assert (
        objective(points, coefficients)
        <= objective(points, fit_reference_coefficients(points)) * 1.0001
    )


def usable(data_dir, table_name, *required_columns):
    rows = [
        row
        for row in read_rows(data_dir, table_name)
        if None not in map(row.get, ("amount", *required_columns))
    ]
    return [row for row in rows if math.isfinite(row["amount"])]


def training_point(row):
    device_risk = {"mobile": 0.3, "desktop": 0.1}.get(row["device_type"], 0.2)
    return (
        row["amount"],
        device_risk,
        row["country"] in ("Nigeria", "Russia"),
        row["is_high_value"],
    )


def serving_point(row):
    device_risk = {"mobile": 0.8, "web": 0.3}.get(row["device_type"], 0.5)
    country_risk = row["country"] not in ("USA", "India", "Germany")
    return (
        row["amount"],
        row["velocity_10min"] or 0,
        device_risk,
        country_risk,
        row["amount"] >= 300,
        row["is_fraud"],
    )


@pytest.mark.parametrize(
    "amount, label", [(1e30, True), (1e30, False), (1e300, True), (1e300, False)]
)
def test_fit_converges_with_extreme_amount_outlier(spark, tmp_path, amount, label):
    rows = [
        silver_row("e", amount=n * 10.0, is_high_value=n % 7 + n > 33)
        for n in range(60)
    ]
    outlier = silver_row("e", amount=amount, is_high_value=label)
    fit = training.train_fraud_model(
        table(spark, "silver_events", [*rows, outlier]),
        ModelStore(spark, str(tmp_path)),
    )
    # An outlier that follows the trend adds no loss; otherwise it forces the amount weight to zero.
    points = [training_point({**row, "amount": row["amount"] * label}) for row in rows]
    assert fit.objective == pytest.approx(
        objective(points, fit_reference_coefficients(points)), rel=1e-4
    )


def test_weekly_refit_uses_walk_forward_validation(spark, data_dir, tmp_path):
    rows = usable(data_dir, "silver_events", "is_high_value")
    weeks = [
        row["loaded_at"].date() - timedelta(row["loaded_at"].weekday()) for row in rows
    ]
    store = ModelStore(spark, str(tmp_path))
    result = (
        training.refit_weekly(load_table(spark, data_dir, "silver_events"), store)
        .orderBy("week_start")
        .collect()
    )

    assert [row.week_start for row in result] == sorted(set(weeks))[1:]
    for test_week, train_rows, test_rows, *coefficients, test_loss in result:
        train_points = [
            training_point(row) for row, week in zip(rows, weeks) if week < test_week
        ]
        test_points = [
            training_point(row) for row, week in zip(rows, weeks) if week == test_week
        ]
        assert (train_rows, test_rows) == (len(train_points), len(test_points))
        assert test_loss == pytest.approx(
            compute_log_losses(test_points, coefficients).mean()
        )
        assert_minimal(train_points, coefficients)
        assert list(store.load(f"week-{test_week}").weights) == coefficients[1:]


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_scoring_uses_model_trained_on_prior_days_regardless_of_batching(
    spark, tmp_path, monkeypatch, batches
):
    tables = hostile_tables.build()
    requests = tables["score_requests"]
    requests = [
        {
            **row,
            "requested_at": row["requested_at"]
            + timedelta(days=row["request_id"] % 18),
        }
        for row in requests
    ]
    input_dir = hostile_tables.write(tmp_path, {**tables, "score_requests": requests})
    monkeypatch.setattr(streams, "replay", partial(replay, batches=batches))
    result = as_dict(
        streams.stream_retrain_and_swap(spark, input_dir),
        "request_id",
        "model_version",
        "risk_score",
    )

    loads = [
        (r["loaded_at"].date() + timedelta(1), r)
        for r in usable(input_dir, "silver_events", "is_high_value")
    ]
    coefficients_by_day = {
        day: fit_reference_coefficients(
            [training_point(row) for available_on, row in loads if available_on <= day]
        )
        for day in dict(loads)
    }
    valid_requests = usable(
        input_dir, "score_requests", "user_id", "device_type", "country"
    )
    assert result.keys() == {row["request_id"] for row in valid_requests}
    for row in valid_requests:
        day = max(
            (day for day in coefficients_by_day if day <= row["requested_at"].date()),
            default=None,
        )
        score = day and math.exp(
            -compute_log_losses(
                [training_point({**row, "is_high_value": True})],
                coefficients_by_day[day],
            )[0]
        )
        assert result[row["request_id"]] == (
            day and f"retrained-{day}T000000",
            pytest.approx(score, abs=0.0001),
        )


def test_rollout_comparison_and_ranking_handle_thousands_of_model_versions(
    spark, tmp_path
):
    def make_model_version(number):
        trained_at = hostile_tables.BASE_TIME + timedelta(seconds=4 * number)
        return (
            f"v{number}",
            "fraud_model",
            trained_at,
            ["amount" if number % 50 == 1 else "age"],
            [number / 2**20],
            0.5,
        )

    tables = {
        **hostile_tables.build(),
        "model_versions": list(map(make_model_version, range(3000))),
    }
    input_dir = hostile_tables.write(tmp_path, tables)
    assert_matches_sql(
        streams.stream_score_with_model_rollout(spark, input_dir),
        streams_sql.ROLLOUT_RESPONSES,
        input_dir,
    )
    assert_matches_sql(
        serving.model_version_comparison(spark, input_dir),
        serving_sql.VERSION_COMPARISON,
        input_dir,
    )
    assert_matches_sql(
        serving.rule_versus_model_ranking(spark, input_dir),
        serving_sql.SCORER_RANKING,
        input_dir,
    )


def test_solver_raises_when_fit_does_not_converge(monkeypatch):
    points = np.array([[1.0, 0.0], [1.0, 9.0]]), np.array([0.0, 1.0]), np.ones(2)
    monkeypatch.setattr(newton, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        newton.minimise(
            lambda trials: {0: newton.sums(*points, trials[0])}, {0: np.zeros(2)}
        )


def test_model_version_is_saved_with_metadata(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    silver_df = table(
        spark,
        "silver_events",
        [silver_row("a"), silver_row("b", amount=900.0, is_high_value=True)],
    )
    training.train_fraud_model(
        silver_df.withColumnRenamed("is_high_value", "flagged"),
        store,
        "2026/a",
        "flagged",
    )
    [saved_model] = store.load_all()
    assert (saved_model.name, saved_model.version, saved_model.features) == (
        "fraud_model",
        "2026/a",
        TRAINING_FEATURES,
    )


def test_training_rejects_unusable_silver(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    silver_df = table(
        spark,
        "silver_events",
        [silver_row("a"), silver_row("b", amount=math.nan, is_high_value=True)],
    )
    with pytest.raises(MissingColumnsError, match="device_type"):
        training.train_fraud_model(silver_df.drop("device_type"), store)
    for df in (silver_df, silver_df.limit(0)):
        with pytest.raises(TrainingDataError, match="both labels"):
            training.train_fraud_model(df, store)
    with pytest.raises(ModelError, match="no model version v1"):
        store.load()


@pytest.mark.parametrize(
    "features, weights",
    [(("age",), (1.0,)), (("amount",), (1.0, 2.0)), (("amount",), (math.inf,))],
)
def test_scoring_rejects_model_incompatible_with_serving_features(
    spark, tmp_path, features, weights
):
    model = LogisticModel("v1", START, features, weights, 0.0)
    assert not model.fits(SERVING_FEATURES)
    with pytest.raises(ModelError, match="unusable"):
        score_requests(
            table(spark, "score_requests", [make_request(1)]), model, str(tmp_path)
        )


def test_extreme_amounts_are_scored_and_invalid_requests_are_rejected(spark, tmp_path):
    rows = [
        make_request(1, amount=1e308),
        make_request(2, amount=-1e308),
        make_request(3, amount=math.inf, country=None),
    ]
    model = LogisticModel("v1", START, ("amount",), (5.0,), 0.0)
    responses_df = score_requests(
        table(spark, "score_requests", rows * 2), model, str(tmp_path)
    )
    assert as_dict(responses_df, "request_id", "risk_score") == {1: 1.0, 2: 0.0}
    rejected_df = spark.read.parquet(f"{tmp_path}/outcome=rejected")
    assert as_dict(rejected_df, "request_id", "rejection_reason") == {
        3: "missing:country,not_finite:amount"
    }
