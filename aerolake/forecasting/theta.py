"""The standard, optimised and dynamic Theta models (Fiorucci et al. 2016).

Each is simple exponential smoothing plus the series' linear trend, weighted by 1 - 1 / theta.
"""

from itertools import count, cycle
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from aerolake.forecasting.family import Family, Parameter, Steps, cross_join_options
from aerolake.functions.sql import alias_exprs


def _build_specs(profiles: DataFrame, season: int) -> DataFrame:
    seasonality_label = (
        "if(is_positive, ' with multiplicative season', ' with additive season')"
    )
    columns = alias_exprs(
        spec=(
            "concat(if(dynamic = 1, 'dynamic ', ''), if(optimised = 1, 'optimised', 'standard'), "
            f"' Theta', if(is_seasonal, {seasonality_label}, ''))"
        ),
        times=f"if(is_seasonal AND is_positive, factors, array_repeat(1D, {season}))",
        plus=f"if(is_seasonal AND NOT is_positive, effects, array_repeat(0D, {season}))",
    )
    return cross_join_options(profiles, dynamic=(0, 1), optimised=(0, 1)).select(
        "*", *columns
    )


def _extrapolate(p: SimpleNamespace, form: SimpleNamespace) -> Steps:
    """Yield one-step forecasts from an expanding-window (dynamic) or full-series (static) trend."""
    level, decay, mean, slope = p.level, 1.0, 0.0, 0.0
    for t, seasonal_factor, seasonal_effect in zip(
        count(1), cycle(form.times), cycle(form.plus)
    ):
        use_dynamic_trend = form.dynamic * (t > 2)
        a = np.where(use_dynamic_trend, mean - slope * t / 2, form.intercept)
        b = np.where(use_dynamic_trend, slope, form.slope)
        prediction = level + p.trend_share * (
            decay * a + (1 - decay * (1 - p.alpha)) / p.alpha * b
        )
        error = yield prediction * seasonal_factor + seasonal_effect
        adjusted_value = prediction + error / seasonal_factor
        level = level + p.alpha * (adjusted_value - level)
        decay = decay * (1 - p.alpha)
        if t > 1:
            slope = ((t - 2) * slope + 6 * (adjusted_value - mean) / t) / (t + 1)
        mean = mean + (adjusted_value - mean) / t


THETA = Family(
    name="theta",
    forms=_build_specs,
    parameters={
        "alpha": Parameter("0.5", 0.1, 0.99),
        "trend_share": Parameter("0.5", 0, 1, used="optimised = 1", otherwise=0.5),
        "level": Parameter("intercept / 2"),
    },
    inputs=("dynamic", "intercept", "slope", "times", "plus"),
    recursion=_extrapolate,
    preset="if(is_seasonal, size(times) - 1, 0)",
)
