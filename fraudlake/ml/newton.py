"""Damped Newton solver for logistic regression. The caller supplies the sums over the training rows.

Coefficients are the intercept followed by the weights. Loss, gradient and Hessian are packed into one
vector, so partial sums can be merged by addition. A trial is a row of coefficients and a row of
per-column scale factors, which are 1 unless squaring the column's values would overflow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Mapping

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PASSES = 2_000
_RELATIVE_TOLERANCE = 1e-11
# Keeps the step finite when columns are collinear, such as a huge constant feature and the intercept.
_RIDGE = 1e-14
_MAX_SCALE = 1e100

PerModel = Mapping[Hashable, np.ndarray]


def sums(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trial: np.ndarray,
) -> np.ndarray:
    """Compute the log loss, gradient and Hessian of a batch. ``design_matrix`` must start with a column of ones."""
    (coefficients, column_scales), sign = trial, 1 - 2 * labels
    # The solver handles overflow by reducing the step size or increasing the column scale.
    with np.errstate(over="ignore", invalid="ignore"):
        losses = np.logaddexp(0, sign * (design_matrix @ coefficients))
        scaled_design = design_matrix / column_scales
        p_incorrect = -np.expm1(-losses)
        p_correct = np.exp(-losses)
        gradient = scaled_design.T @ (weights * sign * p_incorrect)
        hessian = (
            scaled_design.T * (weights * p_incorrect * p_correct)
        ) @ scaled_design
        return np.concatenate([[weights @ losses], gradient, hessian.ravel()])


def minimise(
    evaluate: Callable[[PerModel], PerModel], starts: PerModel
) -> dict[Hashable, tuple[list[float], float]]:
    """Coefficients and objective per model; fails rather than return one that has not converged.

    The searches run in lockstep, so one evaluation serves them all.
    """
    solvers = {key: _NewtonSearch(start) for key, start in starts.items()}
    for _ in range(_MAX_PASSES):
        trials = {
            key: solver.trial for key, solver in solvers.items() if not solver.done
        }
        if not trials:
            return {
                key: (solver.best.tolist(), float(solver.objective))
                for key, solver in solvers.items()
            }
        for key, trial_sums in evaluate(trials).items():
            solvers[key].observe(trial_sums)
    raise ArithmeticError(
        f"a logistic fit has not converged after {_MAX_PASSES} passes"
    )


class _NewtonSearch:
    """Newton's method with backtracking: a trial that increases the objective is retried at half the step size.

    A warm start is kept only while full steps succeed. A failed step indicates that it was fitted without
    an influential outlier, in which case restarting from zero converges faster.
    """

    def __init__(self, start: np.ndarray):
        self.done = False
        self._units = np.ones_like(start)
        self._start_from(start)

    def _start_from(self, start: np.ndarray) -> None:
        self.best, self.objective, self._on_trust = start, np.inf, start.any()
        self._direction, self._step, self._log_scale = (
            np.zeros_like(start),
            1.0,
            np.zeros_like(start),
        )

    @property
    def trial(self) -> np.ndarray:
        return np.array([self.best + self._step * self._direction, self._units])

    def observe(self, trial_sums: np.ndarray) -> None:
        (coefficients, column_scales), size = self.trial, len(self.best)
        penalty_mask = np.r_[0.0, np.ones(size - 1)]
        objective = trial_sums[0] + 0.5 * penalty_mask @ coefficients**2
        if not objective <= self.objective * (1 + _RELATIVE_TOLERANCE):
            self._step /= 2
            if self._on_trust:
                self._start_from(np.zeros(size))
            return
        gradient = (
            trial_sums[1 : size + 1] + penalty_mask * coefficients / column_scales
        )
        hessian = trial_sums[size + 1 :].reshape(size, size) + np.diag(
            penalty_mask / column_scales / column_scales
        )
        hessian_scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
        if not np.isfinite(hessian_scale).all():
            self._units = column_scales * np.where(
                np.isfinite(hessian_scale), 1, _MAX_SCALE
            )
            return
        preconditioned_hessian = hessian / np.outer(
            hessian_scale, hessian_scale
        ) + _RIDGE * np.eye(size)
        direction = (
            -np.linalg.solve(preconditioned_hessian, gradient / hessian_scale)
            / hessian_scale
        )
        # While an extreme outlier dominates the Hessian, steps barely improve the objective even far from the
        # minimum. The Hessian keeps shrinking in that case, so convergence also requires a stable scale.
        log_scale = np.log(hessian_scale) + np.log(column_scales)
        is_scale_stable = np.allclose(log_scale, self._log_scale, rtol=0, atol=0.05)
        self.done = (
            is_scale_stable and -gradient @ direction <= _RELATIVE_TOLERANCE * objective
        )
        self.best, self.objective = coefficients, objective
        self._direction, self._step, self._log_scale = (
            direction / column_scales,
            1.0,
            log_scale,
        )
        self._units = np.maximum(1, hessian_scale / _MAX_SCALE * column_scales)
