"""Entry points that run the reports on a directory of Parquet tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from aerolake.plans.queries import flights_monthly
from aerolake.reports import network, sketches, trends
from aerolake.sources.tables import read_table, read_tables


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts per month of the year, rolled up from the stored Silver table."""
    return trends.monthly_demand(flights_monthly(spark, data_dir)).orderBy("month")


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and their month-over-month change from the stored Silver table."""
    return trends.month_over_month(flights_monthly(spark, data_dir))


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in flight count for each route."""
    return trends.route_month_over_month(read_table(spark, data_dir, "flights"))


def airport_rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing seven-day punctuality and cancellations for each airport and day."""
    return trends.airport_rolling_punctuality(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of the delays at each airport."""
    return sketches.delay_quantiles(read_table(spark, data_dir, "flights"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft and flight numbers for each airport, per year and overall."""
    return sketches.distinct_counts(read_table(spark, data_dir, "flights"))


def route_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs for each reachable airport pair, per airline."""
    return network.route_min_legs(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank in the network of flown routes."""
    return network.airport_pagerank(read_table(spark, data_dir, "flights"))
