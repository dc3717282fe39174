"""Streaming file source for a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.sql import schema_to_ddl
from aerolake.schemas import Schema
from aerolake.sources.storage import escape_glob_path


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema_to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob_path(source_dir))
