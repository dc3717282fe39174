"""Error metrics and residual diagnostics that need another pass over the data."""

import math
from itertools import pairwise
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aerolake.functions.distributions import normal_quantile
from aerolake.functions.sql import inline_rows, alias_exprs, quoted
from aerolake.operators.ordering import RANGE, in_ranges, with_row_number
from aerolake.regression.inference import build_result_table, t_tests
from aerolake.regression.least_squares import FittedModel, Moments, fit, moment_sums
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import create_local_df


def error_metrics(model: FittedModel) -> DataFrame:
    """Return one row with in-sample RMSE, R-squared and the range of actual and fitted values."""
    actual = quoted(model.target)
    error_exprs = _build_error_metric_exprs(actual)
    metrics = alias_exprs(
        **{name: error_exprs[name] for name in ("n_obs", "rmse", "r2")},
        range_low=f"min(least({actual}, fitted))",
        range_high=f"max(greatest({actual}, fitted))",
    )
    return model.residuals().agg(*metrics)


def compute_holdout_errors(df: DataFrame, is_training: str) -> DataFrame:
    """Fit on the rows matching ``is_training``, and return train and test error metrics."""
    model = fit(df.filter(is_training))
    splits = {"train": is_training, "test": f"NOT {is_training}"}
    split_metrics = inline_rows(
        {
            "split": f"'{name}'",
            **_build_error_metric_exprs(quoted(model.target), predicate),
        }
        for name, predicate in splits.items()
    )
    return model.residuals(df).selectExpr(split_metrics)


def residual_spread(model: FittedModel, band_minutes: int = 30) -> DataFrame:
    """Return residual mean and standard deviation per fitted band, to reveal heteroskedasticity."""
    band = alias_exprs(
        band_start=f"floor(fitted / {band_minutes:d}) * {band_minutes:d}"
    )
    metrics = alias_exprs(
        n_obs="count(*)", mean_residual="avg(residual)", std_residual="std(residual)"
    )
    return model.residuals().groupBy(*band).agg(*metrics)


def residual_sample(
    model: FittedModel, key: str = "record_id", size: int = 5000, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` rows, or all if there are fewer.

    The sample is the rows with the lowest hashes of the unique ``key``. Pre-filtering to the
    expected hash range, with a margin of ten standard deviations, avoids sorting most other rows.
    """
    hashed_df = model.residuals().selectExpr(
        "*", f"xxhash64({quoted(key)}, {seed:d}) AS _draw"
    )
    oversample_size = size + 10 * math.sqrt(size) + 100
    if oversample_size < model.n:
        hashed_df = hashed_df.filter(
            f"_draw <= {int(oversample_size / model.n * 2**64) - 2**63}"
        )
    return (
        hashed_df.orderBy("_draw")
        .limit(size)
        .select(key, model.target, "fitted", "residual")
    )


def normal_plot(model: FittedModel, key: str = "record_id") -> DataFrame:
    """Return normal Q-Q plot points for all residuals, with the line fitted through them.

    The unique ``key`` breaks ties, so even a long run of equal residuals is split across tasks.
    """
    n = max(model.n, 1)
    # Filliben's estimate of the uniform order statistic medians.
    level_sql = (
        f"CASE position WHEN {n} THEN pow(0.5, 1 / {n}) WHEN 1 THEN 1 - pow(0.5, 1 / {n}) "
        f"ELSE (position - 0.3175D) / ({n} + 0.365D) END"
    )
    residuals_df = materialize(model.residuals().select("residual", key), "residuals")
    ranked_df = with_row_number(residuals_df, ["residual", key], "position", model.n)
    points = ranked_df.selectExpr(
        "position", "residual", f"{level_sql} AS level"
    ).selectExpr("position", f"{normal_quantile('level')} AS theoretical", "residual")
    points = materialize(points, "normal-plot")
    line = points.agg(
        *alias_exprs(
            slope="regr_slope(residual, theoretical)",
            intercept="regr_intercept(residual, theoretical)",
            r="try_divide(covar_samp(residual, theoretical), std(residual) * std(theoretical))",
        )
    ).first()
    return points.withColumns(
        {name: lit(line[name]).cast("double") for name in line.asDict()}
    )


def approximate_normal_plot(
    model: FittedModel, steps: int = 200, rank_error: float = 2e-4
) -> DataFrame:
    """Return normal Q-Q points at evenly spaced levels, using a quantile sketch to avoid a sort."""
    levels = [step / steps for step in range(1, steps)]
    quantiles = model.residuals().approxQuantile("residual", levels, rank_error)
    rows = (
        {
            "step": step,
            "theoretical": NormalDist().inv_cdf(step / steps),
            "residual": residual,
            "n_obs": model.n,
        }
        for step, residual in enumerate(quantiles, start=1)
    )
    schema = {
        "step": "int",
        "theoretical": "double",
        "residual": "double",
        "n_obs": "bigint",
    }
    return create_local_df(model.rows.sparkSession, rows, schema)


@np.errstate(all="ignore")
def robust_errors(model: FittedModel, confidence: float = 0.95) -> DataFrame:
    """Return the coefficients with White's heteroskedasticity-robust (HC1) standard errors."""
    sums = model.residuals().agg(
        *moment_sums(model.features, weight="residual * residual")
    )
    inverse = model.solution.inverse
    df_resid = model.n - model.solution.rank
    covariance = (
        inverse
        @ Moments.of(sums.first()).products
        @ inverse
        * model.n
        / (df_resid or np.nan)
    )
    return build_result_table(
        model, t_tests(model, covariance, confidence), {"feature": "string"}
    )


@np.errstate(all="ignore")
def residual_tests(model: FittedModel, key: str = "record_id") -> DataFrame:
    """Test the residuals for normality and serial correlation in ``key`` order; return one row."""
    power_sums, squared_diff_sum = _sum_powers_and_squared_diffs(model, key)
    n = np.float64(model.n)
    # Residuals have zero mean, so raw moments are central. An exact fit leaves only rounding error.
    m2, m3, m4 = power_sums / n if model.has_residuals else np.full(3, np.nan)
    skew, kurtosis = m3 / m2**1.5, m4 / m2**2
    jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = (
        _skewness_z_score(skew, n) ** 2 + _kurtosis_z_score(kurtosis, n) ** 2
        if n >= 8
        else np.nan
    )
    row = {
        "n_obs": model.n,
        "skew": skew,
        "kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jb_pvalue": np.exp(-jarque_bera / 2),
        "omnibus": omnibus,
        "omnibus_pvalue": np.exp(-omnibus / 2),
        "durbin_watson": squared_diff_sum / (n * m2),
    }
    return build_result_table(model, [row], {"n_obs": "bigint"})


def _build_error_metric_exprs(actual: str, predicate: str = "true") -> dict[str, str]:
    filter_clause = f"FILTER (WHERE {predicate})"
    mse = f"avg(residual * residual) {filter_clause}"
    return {
        "n_obs": f"count(*) {filter_clause}",
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs(residual)) {filter_clause}",
        "r2": f"1 - try_divide({mse}, var_pop({actual}) {filter_clause})",
    }


def _sum_powers_and_squared_diffs(
    model: FittedModel, key: str
) -> tuple[np.ndarray, float]:
    """Sum the residuals' powers 2 to 4, and the squared differences of consecutive residuals.

    Each key range returns partial sums plus its first and last residuals, which are used to add
    the differences across range boundaries.
    """
    residuals_df = in_ranges(model.residuals().select(key, "residual"), [key], model.n)
    key = quoted(key)
    diff_sql = (
        f"residual - lag(residual) OVER (PARTITION BY {RANGE} ORDER BY {key}) AS step"
    )
    agg_exprs = alias_exprs(
        powers="array(sum(pow(residual, 2)), sum(pow(residual, 3)), sum(pow(residual, 4)))",
        steps="coalesce(sum(step * step), 0)",
        first=f"min_by(residual, {key})",
        last=f"max_by(residual, {key})",
    )
    ranges = sorted(
        residuals_df.selectExpr("*", diff_sql).groupBy(RANGE).agg(*agg_exprs).collect()
    )
    boundary_sum = sum((curr.first - prev.last) ** 2 for prev, curr in pairwise(ranges))
    power_sums = sum((np.array(row.powers) for row in ranges), np.zeros(3))
    return power_sums, boundary_sum + sum(row.steps for row in ranges)


def _skewness_z_score(skew: float, n: float) -> float:
    """Return D'Agostino's (1970) z-score for sample skewness."""
    standardised = skew * np.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (np.sqrt(4 + 2 * excess_kurtosis) + 2)
    return np.arcsinh(standardised * np.sqrt(w2_minus_1 / 2)) / np.sqrt(
        np.log1p(w2_minus_1) / 2
    )


def _kurtosis_z_score(kurtosis: float, n: float) -> float:
    """Return Anscombe and Glynn's (1983) z-score for sample kurtosis."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / np.sqrt(variance)
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * 12
        / ((n + 1) * np.sqrt(variance))
    )
    dof = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + np.sqrt(1 + 4 / sqrt_beta1**2))
    ratio = (1 - 2 / dof) / (1 + standardised * np.sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - np.cbrt(ratio)) / np.sqrt(2 / (9 * dof))
