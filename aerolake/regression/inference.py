"""Standard errors, goodness of fit and collinearity, computed from a model's aggregated sums.

Undefined statistics, such as a t value with a zero standard error, are returned as null.
"""

from collections.abc import Iterable, Mapping
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame

from aerolake.functions.distributions import f_upper_tail, t_critical, t_two_sided
from aerolake.regression.least_squares import FittedModel, finite_or_none, solve
from aerolake.schemas import Schema
from aerolake.sources.tables import create_local_df

MIN_UNEXPLAINED_VARIANCE = 1e-9
"""A feature's VIF is null if the others leave less than this share of its variance unexplained."""


def build_result_table(
    model: FittedModel, rows: Iterable[Mapping], dtypes: Schema
) -> DataFrame:
    """Build a result DataFrame. Columns not in ``dtypes`` are doubles, with NaN and inf as null."""
    rows = [
        {
            name: value if name in dtypes else finite_or_none(value)
            for name, value in row.items()
        }
        for row in rows
    ]
    schema = {name: dtypes.get(name, "double") for name in rows[0]}
    return create_local_df(model.rows.sparkSession, rows, schema)


@np.errstate(all="ignore")
def t_tests(
    model: FittedModel, covariance: np.ndarray, confidence: float
) -> list[dict]:
    """Return each coefficient with its standard error, two-sided t test and confidence interval."""
    df_resid = model.n - model.solution.rank
    critical_value = t_critical(confidence, df_resid) if df_resid else np.nan
    rows = []
    for i, (feature, coef) in enumerate(model.coefficients.items()):
        std_err = np.sqrt(covariance[i, i])
        t_value = coef / std_err
        rows.append(
            {
                "feature": feature,
                "coef": coef,
                "std_err": std_err,
                "t_value": t_value,
                "p_value": (
                    t_two_sided(t_value, df_resid) if np.isfinite(t_value) else None
                ),
                "ci_low": coef - critical_value * std_err,
                "ci_high": coef + critical_value * std_err,
            }
        )
    return rows


@np.errstate(all="ignore")
def coefficient_table(model: FittedModel, confidence: float = 0.95) -> DataFrame:
    """Return classical inference per coefficient, with ``n_obs``, R-squared and RMSE on each row."""
    solution = model.solution
    covariance = solution.inverse * model.rss / (model.n - solution.rank or np.nan)
    model_metrics = {
        "n_obs": model.n,
        "r2": 1 - model.rss / solution.tss,
        "rmse": np.sqrt(model.rss / model.n),
    }
    rows = (row | model_metrics for row in t_tests(model, covariance, confidence))
    return build_result_table(model, rows, {"feature": "string", "n_obs": "bigint"})


@np.errstate(all="ignore")
def fit_summary(model: FittedModel) -> DataFrame:
    """Return one row with R-squared, the F test, log-likelihood, AIC, BIC and condition number."""
    n = model.n
    rank = model.solution.rank
    rss = model.rss
    tss = model.solution.tss
    df_model, df_resid = rank - 1, n - rank
    f_stat = ((tss - rss) / df_model) / (rss / (df_resid or np.nan))
    log_likelihood = -n / 2 * (np.log(2 * np.pi * rss / n) + 1)
    condition_number = None
    if rank == len(model.coefficients):
        matrices = (model.moments.products[:-1, :-1], model.solution.inverse)
        condition_number = np.sqrt(
            np.prod([np.linalg.norm(matrix, 2) for matrix in matrices])
        )
    row = {
        "n_obs": n,
        "df_model": df_model if n else None,
        "df_resid": df_resid if n else None,
        "r2": 1 - rss / tss,
        "adj_r2": 1 - rss / tss * (n - 1) / df_resid,
        "f_stat": f_stat,
        "f_pvalue": (
            f_upper_tail(f_stat, df_model, df_resid) if np.isfinite(f_stat) else None
        ),
        "log_likelihood": log_likelihood,
        "aic": 2 * rank - 2 * log_likelihood,
        "bic": rank * np.log(n) - 2 * log_likelihood,
        "condition_number": condition_number,
    }
    return build_result_table(
        model, [row], {"n_obs": "bigint", "df_model": "int", "df_resid": "bigint"}
    )


@np.errstate(all="ignore")
def collinearity(model: FittedModel) -> DataFrame:
    """Return the correlation of each ordered feature pair, with the first feature's VIF."""
    indices = range(len(model.features))
    centred = model.moments.centred

    def compute_vif(i: int) -> float | None:
        other_indices = [j for j in indices if j != i]
        auxiliary_fit = solve(model.moments.pick([*other_indices, i]))
        unexplained_ratio = auxiliary_fit.unexplained / auxiliary_fit.tss
        return (
            1 / unexplained_ratio
            if unexplained_ratio >= MIN_UNEXPLAINED_VARIANCE
            else None
        )

    vifs = [compute_vif(i) for i in indices]
    rows = (
        {
            "feature": model.features[i],
            "other_feature": model.features[j],
            "correlation": centred[i, j] / np.sqrt(centred[i, i] * centred[j, j]),
            "vif": vifs[i],
        }
        for i, j in permutations(indices, 2)
    )
    return build_result_table(
        model, rows, {"feature": "string", "other_feature": "string"}
    )
