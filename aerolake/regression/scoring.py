"""Fit the delay model on the Gold table, store it in the lake and score new flights."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from aerolake.functions.flights import IS_OPERATED
from aerolake.functions.sql import all_not_null
from aerolake.plans.gold import GOLD_TABLE
from aerolake.regression.design import FEATURES, TARGET, select_complete_cases
from aerolake.regression.inference import coefficient_table
from aerolake.regression.least_squares import FittedModel, fit, build_prediction_sql
from aerolake.sources.lake import ROW_POSITION_EXPR, Lake

log = logging.getLogger(__name__)

MODEL_TABLE = "delay_model"


def fit_on_gold(lake: Lake) -> FittedModel:
    """Fit the delay model on the stored Gold table, and log the number of rows read and used.

    Gold has no primary key, so diagnostics that need one use each row's physical position.
    """
    table = lake.gold(GOLD_TABLE)
    gold_df = table.read()
    model = fit(select_complete_cases(gold_df, f"{ROW_POSITION_EXPR} AS record_id"))
    log.info("%s: %d rows read, %d used", table.name, gold_df.count(), model.n)
    return model


def store_model(lake: Lake, model: FittedModel) -> None:
    """Overwrite the model table with this model's coefficients and inference statistics."""
    lake.gold(MODEL_TABLE).overwrite(coefficient_table(model).coalesce(1))


def load_model(lake: Lake) -> dict[str, float | None]:
    """Load the stored coefficients, including the intercept, keyed by feature name."""
    return dict(
        sorted(lake.gold(MODEL_TABLE).read().select("feature", "coef").collect())
    )


def score_flights(
    flights: DataFrame, coefficients: Mapping[str, float | None]
) -> DataFrame:
    """Return predicted delay and residual, in minutes, for operated flights with all features."""
    return (
        flights.filter(f"{IS_OPERATED} AND {all_not_null(FEATURES)}")
        .selectExpr(
            "record_id", TARGET, f"{build_prediction_sql(coefficients)} AS predicted"
        )
        .selectExpr("*", f"{TARGET} - predicted AS residual")
    )
