"""Types and helpers for defining forecasting model families."""

from collections.abc import Callable, Generator, Mapping
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerolake.functions.sql import array_literal

Steps = Generator[np.ndarray, np.ndarray, None]
"""A generator that yields each month's prediction and receives its error through ``send()``."""


@dataclass(frozen=True)
class Parameter:
    """A parameter to estimate. ``start`` and ``used`` are SQL over a series' profile and spec.

    The parameter is fixed at ``otherwise`` for specs that do not use it.
    """

    start: str
    low: float = -np.inf
    high: float = np.inf
    used: str = "true"
    otherwise: float = 0.0


@dataclass(frozen=True)
class Family:
    """A model family, from which the best spec is selected for each series.

    Attributes:
        forms: takes profiles and the seasonal period, and returns one row per series and
            applicable spec. Adds ``spec`` (the spec name) and the columns listed in ``inputs``.
        recursion: takes the parameters and the ``inputs`` as arrays with one value per row.
        relative_errors: SQL predicate for whether errors are proportional to the prediction.
        warm_up: SQL for the number of leading observations that only initialize the recursion
            and are excluded from the loss.
        preset: SQL for the number of additional parameters estimated from the series beforehand.
        search: for families with too many specs to enumerate. Takes each series' initial spec and
            a function that fits a family's candidates, and returns the fitted specs.
    """

    name: str
    forms: Callable[[DataFrame, int], DataFrame]
    parameters: Mapping[str, Parameter]
    inputs: tuple[str, ...]
    recursion: Callable[[SimpleNamespace, SimpleNamespace], Steps]
    relative_errors: str = "false"
    warm_up: str = "0"
    preset: str = "0"
    search: Callable[[pd.DataFrame, "Estimator"], pd.DataFrame] | None = None


Estimator = Callable[[pd.DataFrame, Family], pd.DataFrame]


def cross_join_options(profiles: DataFrame, **options: tuple) -> DataFrame:
    """Return one row per profile and combination of option values."""
    for name, values in options.items():
        profiles = profiles.selectExpr(
            "*", f"explode({array_literal(values)}) AS {name}"
        )
    return profiles
