"""Run the data-quality checks against a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.duplicates import find_duplicate_keys
from aerolake.quality import consistency, files, tables
from aerolake.schemas import AIRLINES, AIRPORTS, ALL_KEYS, DATE_PARTS, SOURCE_TABLES
from aerolake.sources.tables import read_table, read_tables

FLIGHT_NATURAL_KEY = (
    *DATE_PARTS,
    "airline",
    "flight_number",
    "origin_airport",
    "scheduled_departure",
)


def check_columns(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Compare each delivered file's normalised header with its required columns."""
    return files.check_columns(read_table(spark, data_dir, "source_files"), enforce)


def check_not_null(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report missing values in the key columns required by Bronze and Silver."""
    keys_by_table = {
        "flights_raw": ALL_KEYS,
        "late_flights": ALL_KEYS,
        "airlines": AIRLINES.keys,
        "airports": AIRPORTS.keys,
    }
    return tables.check_not_null(
        read_tables(spark, data_dir, *keys_by_table), keys_by_table, enforce
    )


def check_types(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Report raw flight values that can't be cast to the expected type, per numeric column."""
    return tables.check_types(read_table(spark, data_dir, "flights_raw"), enforce)


def check_lengths(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report strings that exceed their column's maximum length in the relational copy."""
    max_lengths = {table.name: table.widths for table in SOURCE_TABLES}
    return tables.check_lengths(
        read_tables(spark, data_dir, *max_lengths), max_lengths, enforce
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report null and duplicate keys per table, distinguishing exact duplicates from conflicts."""
    primary_keys = {
        "flights": "record_id",
        "late_flights": "record_id",
        "airlines": "iata_code",
        "airports": "iata_code",
    }
    return tables.check_primary_keys(
        read_tables(spark, data_dir, *primary_keys), primary_keys, enforce
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report airline and airport codes used by flights but missing from the lookup tables."""
    flight_dfs = read_tables(spark, data_dir, "flights", "late_flights")
    lookups = read_tables(spark, data_dir, "airlines", "airports")
    return tables.check_foreign_keys(flight_dfs, lookups, enforce)


def check_consistency(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report invalid or contradictory flights that pass the ingestion checks, per airline."""
    return consistency.check_consistency(
        read_table(spark, data_dir, "flights"), enforce
    )


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that were loaded more than once; a single version means exact duplicates."""
    return find_duplicate_keys(
        read_table(spark, data_dir, "flights"), FLIGHT_NATURAL_KEY, "record_id"
    )
