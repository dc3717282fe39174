"""Huber regression, which limits the influence of extreme delays on the fit."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from aerolake.functions.sql import double_literal, alias_exprs, quoted
from aerolake.regression.inference import build_result_table
from aerolake.regression.least_squares import (
    FittedModel,
    Moments,
    moment_sums,
    build_prediction_sql,
    solve,
)

TOLERANCE = 1e-8
"""Convergence threshold for a step's RMS change in predictions, as a fraction of delta."""

MAX_ITERATIONS = 200


def huber_table(base: FittedModel, tuning: float = 1.345) -> DataFrame:
    """Fit a Huber regression on the training data of ``base``; return Huber and OLS coefficients.

    The loss is quadratic up to ``delta``, which is ``tuning`` times the base RMSE, and linear
    beyond. The training data is scanned several times, so it should be materialized first.
    """
    delta = tuning * np.sqrt(base.rss / max(base.n, 1))
    huber_coefs = (
        _minimise(base, delta) if base.has_residuals else base.solution.coefficients
    )
    rows = (
        {
            "feature": name,
            "coef": coef,
            "ols_coef": ols_coef,
            "delta": delta,
            "n_obs": base.n,
        }
        for (name, ols_coef), coef in zip(
            base.coefficients.items(), huber_coefs, strict=True
        )
    )
    return build_result_table(base, rows, {"feature": "string", "n_obs": "bigint"})


@dataclass(frozen=True)
class _SolverState:
    """Coefficients with their loss and the cross-products of the design matrix and residuals.

    ``inner`` covers inliers (|r| <= delta). ``outer`` covers outliers, weighted by delta / |r|.
    """

    coefficients: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    loss: float


def _minimise(base: FittedModel, delta: float) -> np.ndarray:
    """Minimise the Huber loss with a damped Newton method, using one pass over the data per step.

    Rows beyond delta contribute no curvature. ``damping`` scales their weight in the Hessian:
    1 gives the slow but stable iteratively reweighted least squares (IRLS) step, 0 the Newton step.
    """
    state = _evaluate_coefficients(base, base.solution.coefficients, delta)
    damping = 0.1
    gram = base.moments.products[:-1, :-1]
    for _ in range(MAX_ITERATIONS):
        products = state.inner + state.outer
        products[:-1, :-1] = (state.inner + damping * state.outer)[:-1, :-1]
        varies = np.append(base.moments.varies[:-1], True)
        step = solve(Moments.from_products(base.n, products, varies)).coefficients
        if step @ gram @ step <= base.n * (TOLERANCE * delta) ** 2:
            return state.coefficients + step
        candidate = _evaluate_coefficients(base, state.coefficients + step, delta)
        # Near the minimum, improvements are smaller than the rounding error in the summed loss.
        if damping == 1 or candidate.loss <= state.loss * (1 + 1e-12):
            state = candidate
            damping = max(damping / 10, 1e-5)
        else:
            damping = min(damping * 100, 1)
    raise ArithmeticError(f"the Huber fit did not converge in {MAX_ITERATIONS} passes")


def _evaluate_coefficients(
    base: FittedModel, coefficients: np.ndarray, delta: float
) -> _SolverState:
    prediction_sql = build_prediction_sql(
        dict(zip(base.coefficients, coefficients, strict=True))
    )
    delta_sql = double_literal(delta)
    sums_df = (
        base.rows.selectExpr(
            "*", f"{quoted(base.target)} - {prediction_sql} AS residual"
        )
        .selectExpr(
            "*", f"{delta_sql} / greatest(abs(residual), {delta_sql}) AS weight"
        )
        .groupBy(*alias_exprs(is_outer="weight < 1"))
        .agg(*moment_sums([*base.features, "residual"], "weight"))
    )
    empty = Moments.from_products(
        0, np.zeros_like(base.moments.products), base.moments.varies
    )
    group_moments = {row.is_outer: Moments.of(row) for row in sums_df.collect()}
    inliers = group_moments.get(False, empty)
    outliers = group_moments.get(True, empty)
    loss = (
        inliers.products[-1, -1] / 2
        + outliers.products[-1, -1]
        - outliers.n * delta**2 / 2
    )
    return _SolverState(coefficients, inliers.products, outliers.products, loss)
