"""Queries that run the delay models on a directory of Parquet tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans import gold
from aerolake.plans.queries import create_temp_lake
from aerolake.regression import design, inference, residuals
from aerolake.regression.classifier import label_flights, train_late_arrival
from aerolake.regression.design import FEATURES
from aerolake.regression.grouped import fit_per_group
from aerolake.regression.least_squares import FittedModel, fit
from aerolake.regression.robust import huber_table
from aerolake.regression.scoring import fit_on_gold
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import read_table

TRAIN_END = datetime.date(2015, 9, 1)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operated flights with no nulls in the regression target or features."""
    return design.select_complete_cases(
        read_table(spark, data_dir, "flights"), "record_id"
    )


def fit_delay_model(spark: SparkSession, data_dir: str) -> FittedModel:
    """Fit the OLS arrival delay model used by the queries below."""
    return fit(complete_cases(spark, data_dir))


def describe_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the model's columns for arrived flights, including exact quartiles."""
    return design.describe_variables(read_table(spark, data_dir, "flights"))


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and fit the delay model on it; return coefficients, inference and fit metrics."""
    lake = create_temp_lake(spark, data_dir, "flights", "airlines", "airports")
    gold.build(lake)
    return inference.coefficient_table(fit_on_gold(lake))


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression's overall fit statistics."""
    return inference.fit_summary(fit_delay_model(spark, data_dir))


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise feature correlations and variance inflation factors."""
    return inference.collinearity(fit_delay_model(spark, data_dir))


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted arrival delay and residual for every flight in the regression."""
    return fit_delay_model(spark, data_dir).residuals().drop(*FEATURES)


def ols_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample error metrics and the combined range of actual and fitted delays."""
    return residuals.error_metrics(fit_delay_model(spark, data_dir))


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals for normality, and for serial correlation in load order."""
    return residuals.residual_tests(fit_delay_model(spark, data_dir))


def ols_robust_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heteroskedasticity-robust standard errors and confidence intervals."""
    return residuals.robust_errors(fit_delay_model(spark, data_dir))


def residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 5,000 actual, fitted and residual values for plotting."""
    return residuals.residual_sample(fit_delay_model(spark, data_dir))


def residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual mean and standard deviation per 30-minute band of fitted delay."""
    return residuals.residual_spread(fit_delay_model(spark, data_dir))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for all residuals, with the fitted line."""
    return residuals.normal_plot(fit_delay_model(spark, data_dir))


def approx_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 199 approximate normal Q-Q points, few enough to plot at any data size."""
    return residuals.approximate_normal_plot(fit_delay_model(spark, data_dir))


def ols_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression for each origin airport."""
    cases = design.select_complete_cases(
        read_table(spark, data_dir, "flights"), "origin_airport"
    )
    return fit_per_group(cases, "origin_airport")


def ols_holdout(
    spark: SparkSession, data_dir: str, train_end: datetime.date = TRAIN_END
) -> DataFrame:
    """Return the regression's error metrics for the training months and the later holdout."""
    cases = design.select_complete_cases(
        read_table(spark, data_dir, "flights"), "year", "month"
    )
    return residuals.compute_holdout_errors(cases, design.is_up_to_month(train_end))


def robust_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the regression with Huber loss to limit the influence of heavy-tailed residuals."""
    cases = design.select_complete_cases(read_table(spark, data_dir, "flights"))
    return huber_table(fit(materialize(cases, "complete-cases")))


def late_arrival_classifier(
    spark: SparkSession, data_dir: str, train_end: datetime.date = TRAIN_END
) -> DataFrame:
    """Return the late-arrival probability and label for each flight after the training months."""
    flights = label_flights(read_table(spark, data_dir, "flights"))
    is_training = design.is_up_to_month(train_end)
    probability_sql = train_late_arrival(flights.filter(is_training))
    test_df = flights.filter(f"NOT {is_training}")
    return test_df.selectExpr(
        "record_id", "is_late", f"{probability_sql} AS probability"
    )
