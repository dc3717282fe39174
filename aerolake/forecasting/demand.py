"""Forecast total flight demand from the lake."""

import logging

from pyspark.sql import DataFrame

from aerolake.forecasting.evaluation import pivot_forecasts_by_model, score
from aerolake.forecasting.selection import FAMILIES, forecast
from aerolake.forecasting.series import Schedule, fill_gaps, monthly_counts
from aerolake.functions.flights import IS_REAL_MONTH
from aerolake.functions.sql import text_literal
from aerolake.operators.stacking import union_by_name
from aerolake.operators.summaries import DAILY
from aerolake.sources.lake import Lake

log = logging.getLogger(__name__)

SERIES_NAME = "vuelos_mensuales"
FORECAST_TABLE = "demand_forecast"

_FLIGHTS = "sum(total_flights)"


def forecast_total_demand(lake: Lake, schedule: Schedule) -> DataFrame:
    """Forecast total monthly flights with every model family; write and return the scored result.

    Totals come from the daily Silver table because the monthly table aggregates across years. Logs
    the spec selected by each family and the number of flights with an invalid year or month.
    """
    daily_df = lake.silver(DAILY.name).read()
    (invalid_count,) = (
        daily_df.filter(f"{IS_REAL_MONTH} IS NOT TRUE").selectExpr(_FLIGHTS).first()
    )
    log.info(
        "%d flights have an impossible year or month and are in no series",
        invalid_count or 0,
    )
    counts_df = monthly_counts(daily_df, text_literal(SERIES_NAME), _FLIGHTS)
    table = lake.gold(FORECAST_TABLE)
    table.overwrite(score(forecast(counts_df, schedule), counts_df, schedule))
    scored_df = table.read()
    for row in scored_df.filter("horizon = 1").collect():
        log.info(
            "%s selected %s, with a test error of %s", row.model, row.spec, row.mae
        )
    return scored_df


def total_demand_outlook(lake: Lake, schedule: Schedule) -> DataFrame:
    """Return one row per month with its ``split``, ``actual`` and each model's forecast.

    Includes the full history for plotting alongside the forecasts. Training months have null
    forecasts.
    """
    counts_df = monthly_counts(
        lake.silver(DAILY.name).read(), text_literal(SERIES_NAME), _FLIGHTS
    )
    history_df = fill_gaps(counts_df, schedule.train_end)
    models = [family.name for family in FAMILIES]
    forecasts_df = pivot_forecasts_by_model(
        forecast_total_demand(lake, schedule), models, schedule
    )
    train_df = history_df.selectExpr("ds", "'train' AS split", "y AS actual")
    return union_by_name([train_df, forecasts_df.drop("unique_id", "horizon")])
