"""Exponential smoothing state-space models (Hyndman, Koehler, Snyder and Grose 2002)."""

from collections import deque
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from aerolake.forecasting.family import Family, Parameter, Steps, cross_join_options
from aerolake.functions.sql import alias_exprs


def _build_specs(profiles: DataFrame, season: int) -> DataFrame:
    """Build the valid (error, trend, season) specs for each series.

    Component codes are N (none), A (additive), Ad (additive damped) and M (multiplicative).
    """
    zeros_sql = f"array_repeat(0D, {season})"
    columns = alias_exprs(
        spec="format_string('ETS(%s,%s,%s)', error, trend, season)",
        pattern=f"CASE season WHEN 'A' THEN effects WHEN 'M' THEN factors ELSE {zeros_sql} END",
        multiplies="season = 'M'",
    )
    return (
        cross_join_options(
            profiles, error=("A", "M"), trend=("N", "A", "Ad"), season=("N", "A", "M")
        )
        .filter(f"season = 'N' OR n >= {2 * season}")
        .filter("if(error = 'M', is_positive, season != 'M')")
        .select("*", *columns)
    )


def _smooth(p: SimpleNamespace, form: SimpleNamespace) -> Steps:
    level = p.level
    trend = p.trend
    seasonal_states = deque(form.pattern)
    beta = p.alpha * p.beta_share
    gamma = (1 - p.alpha) * p.gamma_share
    while True:
        trend = p.phi * trend
        base = level + trend
        seasonal = seasonal_states.popleft()
        error = yield np.where(form.multiplies, base * seasonal, base + seasonal)
        adjusted_error = np.where(form.multiplies, error / seasonal, error)
        level = base + p.alpha * adjusted_error
        trend = trend + beta * adjusted_error
        seasonal_states.append(
            seasonal + gamma * np.where(form.multiplies, error / base, error)
        )


# Beta and gamma are estimated as fractions of their usual upper bounds, alpha and 1 - alpha.
ETS = Family(
    name="ets",
    forms=_build_specs,
    parameters={
        "alpha": Parameter("0.3", 1e-4, 0.9999),
        "beta_share": Parameter("0.1", 1e-4, 0.9999, used="trend != 'N'"),
        "gamma_share": Parameter("0.05", 1e-4, 0.9999, used="season != 'N'"),
        "phi": Parameter("0.95", 0.8, 0.98, used="trend = 'Ad'", otherwise=1),
        "level": Parameter("greatest(intercept, 0.1)"),
        "trend": Parameter("slope", used="trend != 'N'"),
    },
    inputs=("pattern", "multiplies"),
    recursion=_smooth,
    relative_errors="error = 'M'",
    preset="if(season = 'N', 0, size(pattern) - 1)",
)
