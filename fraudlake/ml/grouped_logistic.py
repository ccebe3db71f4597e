"""Fit one logistic regression per group, handling heavily skewed group sizes.

Spark ML fits one model per job, and ``applyInPandas`` needs a whole group in one task. Small groups are
therefore fitted in one task each, while large groups share distributed Newton iterations: a single pass
aggregates the loss, gradient and Hessian for all of them, and only those sums are collected to the driver.
To reduce the number of passes, each large group is warm-started from a fit on a sample of its rows.
The final model still minimises the objective over all of the group's rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fraudlake.ml.newton import PerModel, minimise, sums
from fraudlake.operators.joins import lookup_join
from fraudlake.storage import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MODELS_PER_PASS = 10_000
_FIT_SCHEMA = "rows bigint, positives bigint, thinned boolean, coefficients array<double>, objective double"

# Splits a batch of points into (model key, training points for that model) pairs.
_GroupSplitter = Callable[
    [pd.DataFrame, PerModel], Iterable[tuple[Hashable, pd.DataFrame]]
]


def fit_per_group(
    points: DataFrame, group: str, features: Sequence[str], rows_per_task: int = 100_000
) -> DataFrame:
    """Fit one model for each group of ``logistic.weighted_points`` that contains both classes.

    Returns the group, ``rows``, ``positives``, ``intercept``, ``weights`` and ``objective``.
    """
    points = materialize(points)
    fits_df = _fit_in_tasks(points, group, features, rows_per_task)
    return _refine_sampled_fits(
        fits_df, points, group, features, lambda batch, _: batch.groupby(group)
    )


def fit_per_prefix(
    points: DataFrame,
    period_col: str,
    features: Sequence[str],
    wanted: DataFrame,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Like :func:`fit_per_group`, but fit each calendar period in ``wanted`` on that period and all earlier ones.

    Points are not replicated across the expanding windows: tasks add each point to the sums of every model it
    belongs to. All models are warm-started from fits in a single task on up to roughly ``rows_per_task`` points.
    """
    points = materialize(points)
    expanding_window = Window.orderBy(period_col)
    counts_df = points.groupBy(period_col).agg(
        F.sum(F.sum("weight")).over(expanding_window).alias("rows"),
        F.sum(F.sum(F.when(F.col("label") == 1, F.col("weight"))))
        .over(expanding_window)
        .alias("positives"),
    )
    period_counts = list(
        map(
            tuple,
            counts_df.where("positives < rows")
            .join(wanted, period_col, "left_semi")
            .collect(),
        )
    )
    fraction = min(1.0, rows_per_task / points.count()) if period_counts else 0.0

    def fit_initial_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample_pdf = pd.concat(
            list(batches) or [pd.DataFrame(columns=[period_col, "label"])]
        )
        for period, n_rows, n_positives in period_counts:
            train_pdf = sample_pdf[sample_pdf[period_col] <= period]
            zero_fit = ([0.0] * (len(features) + 1), 0.0)
            fit = (
                _fit_arrays(*_to_training_arrays(train_pdf, features))
                if train_pdf["label"].nunique() == 2
                else zero_fit
            )
            yield pd.DataFrame([(period, n_rows, n_positives, fraction < 1, *fit)])

    sampled_df = points.sample(fraction, seed=0).withColumn(
        "weight", F.try_divide("weight", F.lit(fraction))
    )
    fits_df = sampled_df.repartition(1).mapInPandas(
        fit_initial_models, f"{_group_ddl(points, period_col)}, {_FIT_SCHEMA}"
    )
    return _refine_sampled_fits(
        fits_df,
        points,
        period_col,
        features,
        lambda batch, keys: ((k, batch[batch[period_col] <= k]) for k in keys),
    )


def _refine_sampled_fits(
    fits_df: DataFrame,
    points: DataFrame,
    group: str,
    features: Sequence[str],
    members: _GroupSplitter,
) -> DataFrame:
    """Refit the models trained on samples against their full data, using the sampled fits as warm starts."""
    fits_df = materialize(fits_df)
    evaluate = partial(_compute_distributed_sums, points, group, features, members)
    final_df = fits_df.where(~F.col("thinned"))
    sampled_fits = fits_df.where("thinned").toLocalIterator()
    while initial_fits := list(islice(sampled_fits, _MODELS_PER_PASS)):
        refined_fits = pa.Table.from_pylist(_refine(evaluate, group, initial_fits))
        final_df = final_df.unionByName(
            points.sparkSession.createDataFrame(refined_fits, fits_df.schema)
        )
    intercept = F.col("coefficients")[0].alias("intercept")
    weights = F.slice("coefficients", 2, len(features)).alias("weights")
    return final_df.select(group, "rows", "positives", intercept, weights, "objective")


def _fit_in_tasks(
    points: DataFrame, group: str, features: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Fit each group in one task, using all rows for small groups and a label-stratified sample for large ones."""
    n_positives = F.sum(F.when(F.col("label") == 1, F.col("weight")))
    counts_df = points.groupBy(group).agg(
        F.sum("weight").alias("rows"), n_positives.alias("positives")
    )
    class_count = F.when(F.col("label") == 1, F.col("positives")).otherwise(
        F.col("rows") - F.col("positives")
    )
    is_sampled = F.col("rows") > rows_per_task
    sample_prob = F.when(
        is_sampled,
        F.least(F.col("weight") * (rows_per_task / 2) / class_count, F.lit(1.0)),
    ).otherwise(1.0)
    sampled_df = (
        lookup_join(
            points,
            counts_df.where(F.col("positives") < F.col("rows")),
            [group],
            "inner",
        )
        .where(F.rand(seed=0) < sample_prob)
        .withColumns({"weight": F.col("weight") / sample_prob, "thinned": is_sampled})
    )

    def fit_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        coefficients, objective = _fit_arrays(*_to_training_arrays(group_pdf, features))
        summary_pdf = group_pdf[[group, "rows", "positives", "thinned"]].head(1)
        return summary_pdf.assign(coefficients=[coefficients], objective=objective)

    return sampled_df.groupBy(group).applyInPandas(
        fit_group, f"{_group_ddl(points, group)}, {_FIT_SCHEMA}"
    )


def _refine(
    evaluate: Callable[[PerModel], PerModel], group: str, initial_fits: Sequence[Row]
) -> list[dict]:
    minima = minimise(
        evaluate, {fit[group]: np.array(fit.coefficients) for fit in initial_fits}
    )
    return [
        {**fit.asDict(), **dict(zip(("coefficients", "objective"), minima[fit[group]]))}
        for fit in initial_fits
    ]


def _compute_distributed_sums(
    points: DataFrame,
    group: str,
    features: Sequence[str],
    members: _GroupSplitter,
    trials: PerModel,
) -> PerModel:
    """Sum the loss, gradient and Hessian of each trial model in one pass, pre-aggregating before the shuffle."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for key, group_pdf in members(batch, trials):
                if key in trials:
                    totals[key] = totals.get(key, 0) + sums(
                        *_to_training_arrays(group_pdf, features), trials[key]
                    )
        if totals:
            yield pd.DataFrame({group: list(totals), "sums": list(totals.values())})

    n_params = len(features) + 1
    elementwise_sum = F.array(
        *[
            F.sum(F.col("sums")[index])
            for index in range(1 + n_params + n_params * n_params)
        ]
    )
    partials_df = points.mapInPandas(
        compute_partial_sums, f"{_group_ddl(points, group)}, sums array<double>"
    )
    return {
        key: np.array(total, dtype=float)
        for key, total in partials_df.groupBy(group).agg(elementwise_sum).collect()
    }


def _group_ddl(points: DataFrame, group: str) -> str:
    return f"`{group}` {points.schema[group].dataType.simpleString()}"


def _to_training_arrays(
    pdf: pd.DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float)]
    )
    return (
        design_matrix,
        pdf["label"].to_numpy(dtype=float),
        pdf["weight"].to_numpy(dtype=float),
    )


def _fit_arrays(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[list[float], float]:
    return minimise(
        lambda trials: {0: sums(design_matrix, labels, weights, trials[0])},
        {0: np.zeros(design_matrix.shape[1])},
    )[0]
