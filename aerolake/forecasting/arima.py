"""Automatic seasonal ARIMA (Hyndman and Khandakar 2008).

Statistical tests determine the differencing, and a stepwise search selects the orders. The search
starts from a few low-order specs and moves to a neighbouring order while AICc improves; orders are
limited only by series length. All series in a task are batched at each step. Specs are fitted by
conditional least squares on the same months, so their AICc values are comparable.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import count, product
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerolake.forecasting.family import Estimator, Family, Parameter, Steps
from aerolake.functions.sql import alias_exprs

# AR and MA terms are estimated as partial autocorrelations: any values within these bounds give a
# stationary, invertible model.
_PACF_PARAMETER = Parameter("0", -0.99, 0.99)
_FACTORS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
_INITIAL_ORDERS = ((0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1), (2, 2, 1, 1))


class _Orders(NamedTuple):
    ar: int
    ma: int
    seasonal_ar: int
    seasonal_ma: int
    constant: int

    def neighbours(self) -> Iterator["_Orders"]:
        """Yield specs within one step in the non-seasonal orders, seasonal orders or constant."""
        yield self._replace(constant=1 - self.constant)
        for ar, ma in product((-1, 0, 1), repeat=2):
            yield self._replace(ar=self.ar + ar, ma=self.ma + ma)
            yield _Orders(
                *self[:2], self.seasonal_ar + ar, self.seasonal_ma + ma, self.constant
            )

    def suits(self, series: tuple) -> bool:
        """Return whether the spec is valid and the series is long enough for its fit and AICc."""
        max_seasonal_order = max(self.seasonal_ar, self.seasonal_ma)
        return (
            min(self) >= 0
            and (
                not max_seasonal_order
                or series.n >= (max_seasonal_order + 1) * series.season
            )
            and (not self.constant or _allows_constant(series))
            and series.scored > sum(self) + 2
        )

    def spec(self, series: tuple) -> str:
        nonseasonal = f"({self.ar},{series.differences},{self.ma})"
        seasonal = (
            f"({self.seasonal_ar},{series.seasonal_differences},{self.seasonal_ma})"
        )
        return f"ARIMA{nonseasonal}{seasonal}[{series.season}]{' with constant' * self.constant}"


def _allows_constant(series: tuple) -> bool:
    return series.differences + series.seasonal_differences <= 1


def _build_specs(profiles: DataFrame, season: int) -> DataFrame:
    warm_up_sql = f"differences + {season} * seasonal_differences"
    return profiles.select(
        "*", *alias_exprs(spec="'ARIMA'", season=str(season), unusable=warm_up_sql)
    )


def _stepwise_search(profiles: pd.DataFrame, estimate: Estimator) -> pd.DataFrame:
    """Return the best spec for each series, stopping when no neighbour improves its AICc."""
    series = list(profiles.itertuples())
    frontier = {
        (idx, _Orders(p, q, *seasonal, int(_allows_constant(profile))))
        for idx, profile in enumerate(series)
        for p, q, *initial_seasonal in _INITIAL_ORDERS
        for seasonal in (initial_seasonal, (0, 0))
    }
    visited, best = set(), None
    while pending := sorted(
        (idx, orders) for idx, orders in frontier - visited if orders.suits(series[idx])
    ):
        visited |= frontier
        specs = [orders.spec(series[idx]) for idx, orders in pending]
        candidates, family = _build_candidates(profiles, pending)
        fitted = pd.concat([best, estimate(candidates.assign(spec=specs), family)])
        best = fitted.sort_values(["aicc", "spec"]).drop_duplicates("place")
        best_orders = zip(best["place"], best["orders"], strict=True)
        frontier = {
            (idx, neighbour)
            for idx, orders in best_orders
            for neighbour in orders.neighbours()
        }
    return best


def _build_candidates(
    profiles: pd.DataFrame, series_orders: list[tuple[int, _Orders]]
) -> tuple[pd.DataFrame, Family]:
    """Build a candidate row per (series index, orders) pair and a family covering all their lags."""
    series_indices, orders = map(list, zip(*series_orders, strict=True))
    orders_df = pd.DataFrame(orders)
    terms = [
        (factor, lag)
        for factor in _FACTORS
        for lag in range(1, orders_df[factor].max() + 1)
    ]
    free_mask = np.array(
        [
            orders_df["constant"] > 0,
            *(orders_df[factor] >= lag for factor, lag in terms),
        ]
    ).T
    candidates = profiles.iloc[series_indices].reset_index(drop=True)
    start = np.pad(np.stack(candidates["start"]), [(0, 0), (0, len(terms))]) * free_mask
    candidates = candidates.assign(
        place=series_indices,
        orders=orders,
        free=list(free_mask),
        start=list(start),
        size=free_mask.sum(axis=1),
    )
    parameters = {
        **ARIMA.parameters,
        **{f"{factor}{lag}": _PACF_PARAMETER for factor, lag in terms},
    }
    return candidates, replace(ARIMA, parameters=parameters)


def _pacf_to_coefficients(p: SimpleNamespace, factor: str) -> list[np.ndarray]:
    """Convert a factor's partial autocorrelations to coefficients (Durbin-Levinson)."""
    sign, coefs = 1 if factor.endswith("ma") else -1, []
    while (pacf := getattr(p, f"{factor}{len(coefs) + 1}", None)) is not None:
        coefs = [
            a + sign * pacf * b for a, b in zip(coefs, coefs[::-1], strict=True)
        ] + [pacf]
    return coefs


def _run_arima_filter(p: SimpleNamespace, form: SimpleNamespace) -> Steps:
    """Yield one-step-ahead predictions, with each factor adding a term from its lagged inputs."""

    def sum_lags(
        coefs: list[np.ndarray], history: list[np.ndarray], step: int
    ) -> np.ndarray:
        return sum(map(np.multiply, coefs, history[-step::-step]))

    ar_coefs, ma_coefs, sar_coefs, sma_coefs = (
        _pacf_to_coefficients(p, factor) for factor in _FACTORS
    )
    integration_coefs = [form.differences, -(form.differences // 2)]
    period = form.season[0]
    errors, ma_inputs, ar_inputs, stationary, values, seasonal_diffs = (
        [] for _ in range(6)
    )
    for month in count():
        seasonal_ma = sum_lags(sma_coefs, errors, period)
        nonseasonal = sum_lags(ma_coefs, ma_inputs, 1) + sum_lags(
            ar_coefs, ar_inputs, 1
        )
        seasonal_ar = sum_lags(sar_coefs, stationary, period)
        seasonal_lag = sum_lags([form.seasonal_differences], values, period)
        integration_term = sum_lags(integration_coefs, seasonal_diffs, 1) + seasonal_lag
        prediction = seasonal_ma + nonseasonal + seasonal_ar + p.mean + integration_term
        error = yield prediction
        errors.append(error * (month >= form.unusable))
        ma_inputs.append(errors[-1] + seasonal_ma)
        ar_inputs.append(ma_inputs[-1] + nonseasonal)
        stationary.append(ar_inputs[-1] + seasonal_ar)
        values.append(prediction + error)
        seasonal_diffs.append(values[-1] - seasonal_lag)


ARIMA = Family(
    name="arima",
    forms=_build_specs,
    parameters={"mean": Parameter("int(unusable = 0)")},
    inputs=("differences", "seasonal_differences", "unusable", "season"),
    recursion=_run_arima_filter,
    warm_up="unusable",
    search=_stepwise_search,
)
