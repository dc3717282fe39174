"""Candidate model fitting, model selection and forecast generation for each series."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame

from aerolake.forecasting.arima import ARIMA
from aerolake.forecasting.estimation import ESTIMATES, TOLERANCE, estimate
from aerolake.forecasting.ets import ETS
from aerolake.forecasting.family import Family
from aerolake.forecasting.profiles import profile_series
from aerolake.forecasting.series import Schedule, fill_gaps
from aerolake.forecasting.theta import THETA
from aerolake.functions.sql import (
    array_literal,
    schema_to_ddl,
    double_literal,
    alias_exprs,
    text_literal,
)
from aerolake.operators.stacking import union_by_name
from aerolake.sources.scratch import materialize

FAMILIES = (ETS, ARIMA, THETA)

MIN_MONTHS = 9
"""The minimum series length for fitting. Shorter series use the fallback forecast."""

SERIES_PER_TASK = 50


def select_models(
    counts: DataFrame,
    schedule: Schedule,
    families: Sequence[Family] = FAMILIES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Select the specification with the lowest training AICc for each series and model family.

    The counts are used without outlier removal.

    Each row has ``spec``, ``parameters``, ``aicc``, ``train_months``, the forecast ``path`` and its
    ``deviations``. If no specification could be fitted, ``is_fallback`` marks a random walk from
    the last value. Series that start after the training period are excluded.
    """
    # Repartition because the counts are small but compute-heavy, and Spark would use a single task.
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    history_df = fill_gaps(
        counts.repartition(parallelism, "unique_id"), schedule.train_end
    )
    profiles_df = materialize(
        profile_series(history_df, schedule.season), "series-profiles"
    )
    num_partitions = max(
        1, min(parallelism, math.ceil(profiles_df.count() / SERIES_PER_TASK))
    )
    repartitioned_df = profiles_df.repartition(num_partitions, "unique_id")
    fitted_dfs = [
        _fit_candidates(repartitioned_df, family, schedule, tolerance)
        for family in families
    ]
    ranking_window = "PARTITION BY unique_id, model ORDER BY is_fallback, aicc, spec"
    return (
        union_by_name(
            [*fitted_dfs, _build_fallback_forecasts(profiles_df, families, schedule)]
        )
        .selectExpr("*", f"row_number() OVER ({ranking_window}) AS place")
        .where("place = 1")
        .drop("place")
    )


def forecast(
    counts: DataFrame, schedule: Schedule, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Return a point forecast and prediction interval per series, family and forecast month.

    Demand can't be negative, so the forecast and both bounds are clipped at zero.
    """
    margin = f"{double_literal(NormalDist().inv_cdf(0.5 + schedule.level / 200))} * deviations[step]"
    lower_column, upper_column = schedule.bounds
    columns = alias_exprs(
        ds=f"add_months(DATE'{schedule.train_end}', step + 1)",
        horizon="step + 1",
        forecast="greatest(point, 0)",
        **{
            lower_column: f"greatest(point - {margin}, 0)",
            upper_column: f"greatest(point + {margin}, 0)",
        },
    )
    return (
        select_models(counts, schedule, families)
        .selectExpr("*", "posexplode(path) AS (step, point)")
        .select("unique_id", "model", *columns, "is_fallback", "spec")
    )


def _fit_candidates(
    profiles_df: DataFrame, family: Family, schedule: Schedule, tolerance: float
) -> DataFrame:
    """Fit a family's candidates to each series and return the successful fits with their AICc."""
    candidates_df = _build_candidates(profiles_df, family, schedule.season)
    dtypes = dict(candidates_df.dtypes)
    schema = {name: dtypes[name] for name in ("unique_id", "spec", "n")} | ESTIMATES
    estimator = partial(estimate, horizon=schedule.horizon, tolerance=tolerance)

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fitted_pdf = (
                family.search(batch, estimator)
                if family.search
                else estimator(batch, family)
            )
            yield fitted_pdf.dropna(subset="aicc")[list(schema)]

    columns = alias_exprs(
        unique_id="unique_id",
        model=text_literal(family.name),
        spec="spec",
        parameters="parameters",
        aicc="aicc",
        train_months="int(n)",
        is_fallback="false",
    )
    return candidates_df.mapInPandas(fit_batches, schema_to_ddl(schema)).select(
        *columns, "path", "deviations"
    )


def _build_candidates(profiles_df: DataFrame, family: Family, season: int) -> DataFrame:
    """Pair each series with every applicable specification that has enough data to compute AICc."""
    parameters = family.parameters.values()
    initial_values = (
        f"double(if({p.used}, {p.start}, {p.otherwise}))" for p in parameters
    )
    columns = alias_exprs(
        start=f"array({', '.join(initial_values)})",
        free=f"array({', '.join(p.used for p in parameters)})",
        size=" + ".join([family.preset, *(f"int({p.used})" for p in parameters)]),
        relative_errors=family.relative_errors,
        warm_up=family.warm_up,
        scored=f"n - {family.warm_up}",
    )
    return (
        family.forms(profiles_df.where(f"n >= {MIN_MONTHS}"), season)
        .select("unique_id", "spec", "n", "scale", "y", *family.inputs, *columns)
        .where("scored > size + 2")
    )


def _build_fallback_forecasts(
    profiles_df: DataFrame, families: Sequence[Family], schedule: Schedule
) -> DataFrame:
    steps = f"sequence(1, {schedule.horizon})"
    return profiles_df.select(
        *alias_exprs(
            unique_id="unique_id",
            model=f"explode({array_literal(family.name for family in families)})",
            spec="'last value'",
            train_months="int(n)",
            is_fallback="true",
            path=f"array_repeat(element_at(y, -1) * scale, {schedule.horizon})",
            deviations=f"transform({steps}, step -> sqrt(step) * step_deviation * scale)",
        )
    )
