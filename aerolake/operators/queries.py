"""Run the row-level operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from aerolake.schemas import DATE_PARTS, ROUTE_COLUMNS
from aerolake.sources.tables import read_table
