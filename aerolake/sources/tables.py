"""Helpers for reading Parquet tables and creating DataFrames from small local datasets."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolake.functions.sql import schema_to_ddl
from aerolake.schemas import (
    FILE_HEADERS,
    LATE_FLIGHTS,
    RAW_FLIGHTS,
    SOURCE_TABLES,
    Schema,
)

TABLE_SCHEMAS: Mapping[str, Schema] = {
    **{table.name: table.schema for table in SOURCE_TABLES},
    "late_flights": LATE_FLIGHTS,
    "flights_raw": RAW_FLIGHTS,
    "source_files": FILE_HEADERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schema_to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from dicts. Missing keys become null.

    Using Arrow produces a relation of known size that can be read without a Python worker.
    """
    spark_schema = StructType.fromDDL(schema_to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
