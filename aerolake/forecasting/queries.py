"""Forecasting queries that run on a directory of Parquet tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from aerolake.forecasting import evaluation
from aerolake.forecasting.arima import ARIMA
from aerolake.forecasting.backtest import backtest
from aerolake.forecasting.demand import forecast_total_demand, total_demand_outlook
from aerolake.forecasting.ets import ETS
from aerolake.forecasting.family import Family
from aerolake.forecasting.selection import FAMILIES, forecast, select_models
from aerolake.forecasting.series import Schedule, monthly_counts, split_series
from aerolake.forecasting.theta import THETA
from aerolake.functions.flights import ROUTE_LABEL
from aerolake.operators.summaries import DAILY
from aerolake.plans import silver
from aerolake.sources.lake import Lake
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import read_table

SCHEDULE = Schedule(train_end=datetime.date(2015, 9, 1))
"""Train through September 2015, test on the rest of that year, and forecast six more months."""

_MODELS = [family.name for family in FAMILIES]


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total monthly flights from Silver with three models and flag the most accurate."""
    lake = _build_lake_with_daily_table(spark, data_dir)
    forecast_columns = (
        "unique_id",
        "model",
        "ds",
        "split",
        "actual",
        "forecast",
        *SCHEDULE.bounds,
    )
    return forecast_total_demand(lake, SCHEDULE).selectExpr(
        *forecast_columns, "mae", "is_best"
    )


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical monthly flight totals alongside the three models' forecasts."""
    return total_demand_outlook(_build_lake_with_daily_table(spark, data_dir), SCHEDULE)


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series for each route, split into training and test months."""
    return split_series(
        _materialize_monthly_counts(spark, data_dir, ROUTE_LABEL), SCHEDULE
    )


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout errors of three baseline forecasts for each route."""
    counts_df = monthly_counts(read_table(spark, data_dir, "flights"), ROUTE_LABEL)
    return evaluation.compute_baseline_errors(counts_df, SCHEDULE)


def forecast_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's monthly departures with exponential smoothing."""
    return _forecast_with_family(spark, data_dir, "origin_airport", ETS)


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's monthly departures with ARIMA."""
    return _forecast_with_family(spark, data_dir, "origin_airport", ARIMA)


def forecast_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's monthly flights with a Theta model."""
    return _forecast_with_family(spark, data_dir, ROUTE_LABEL, THETA)


def forecast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airline's monthly flights with all three models, pivoted by model."""
    return evaluation.pivot_forecasts_by_model(
        _forecast_and_score(spark, data_dir, "airline"), _MODELS, SCHEDULE
    )


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three models by holdout error for each airline."""
    return evaluation.rank_models(
        _forecast_and_score(spark, data_dir, "airline"), SCHEDULE
    )


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's six-month forecast from the model with the lowest holdout error."""
    return evaluation.select_best_forecast(
        _forecast_and_score(spark, data_dir, "origin_airport"), _MODELS, SCHEDULE
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's error, bias and coverage per airline over four quarterly refits."""
    return backtest(_materialize_monthly_counts(spark, data_dir, "airline"), SCHEDULE)


def forecast_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected specification and its parameters, as JSON, per airline and model."""
    counts_df = monthly_counts(read_table(spark, data_dir, "flights"), "airline")
    return select_models(counts_df, SCHEDULE).selectExpr(
        "unique_id",
        "model",
        "spec",
        "to_json(parameters) AS parameters",
        "aicc",
        "train_months",
        "is_fallback",
    )


def _build_lake_with_daily_table(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    silver.publish(lake, DAILY, DAILY.of(read_table(spark, data_dir, "flights")))
    return lake


def _materialize_monthly_counts(
    spark: SparkSession, data_dir: str, series_id: str
) -> DataFrame:
    """Materialize monthly counts so that jobs that read them twice scan flights only once."""
    return materialize(
        monthly_counts(read_table(spark, data_dir, "flights"), series_id), "counts"
    )


def _forecast_with_family(
    spark: SparkSession, data_dir: str, series_id: str, family: Family
) -> DataFrame:
    counts_df = monthly_counts(read_table(spark, data_dir, "flights"), series_id)
    return forecast(counts_df, SCHEDULE, [family]).drop("model", "horizon", "spec")


def _forecast_and_score(
    spark: SparkSession, data_dir: str, series_id: str
) -> DataFrame:
    counts_df = _materialize_monthly_counts(spark, data_dir, series_id)
    return evaluation.score(forecast(counts_df, SCHEDULE), counts_df, SCHEDULE)
