"""Target, features and training data selection for the delay model."""

import datetime

from pyspark.sql import DataFrame

from aerolake.functions.flights import IS_OPERATED
from aerolake.functions.sql import all_not_null
from aerolake.operators.quantiles import describe
from aerolake.schemas import DELAY_CAUSE_COLUMNS

TARGET = "arrival_delay"
FEATURES = ("departure_delay", "distance", *DELAY_CAUSE_COLUMNS)
INTERCEPT = "const"


def select_complete_cases(flights: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the target and the features for operated flights.

    Rows with a null target or feature are dropped, never imputed. Delay causes are only recorded
    for late arrivals, so the model only describes those flights.
    """
    variables = (TARGET, *FEATURES)
    complete_df = flights.filter(f"{IS_OPERATED} AND {all_not_null(variables)}")
    return complete_df.selectExpr(*extra_cols, *variables)


def describe_variables(flights: DataFrame) -> DataFrame:
    """Return summary statistics of the target and features for operated flights that arrived."""
    return describe(
        flights.filter(f"{IS_OPERATED} AND {TARGET} IS NOT NULL"), [TARGET, *FEATURES]
    )


def is_up_to_month(cutoff: datetime.date) -> str:
    """Return a SQL predicate matching flights in or before the month of ``cutoff``."""
    return (
        f"(year < {cutoff.year} OR (year = {cutoff.year} AND month <= {cutoff.month}))"
    )
