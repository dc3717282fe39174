"""Bronze layer: ingest the source files into typed, validated Parquet tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from aerolake.errors import DataQualityError
from aerolake.functions.cells import is_missing, is_number
from aerolake.functions.sql import all_not_null, any_of, alias_exprs
from aerolake.quality.files import get_file_statuses
from aerolake.quality.records import FAULTS, with_faults
from aerolake.schemas import DATE_PARTS, FLIGHTS, SOURCE_TABLES, SourceTable
from aerolake.session import run_concurrently
from aerolake.sources.csv_files import (
    FOLDER,
    Delivery,
    open_delivery,
    read_typed,
    undelivered_columns,
)
from aerolake.sources.lake import Lake
from aerolake.sources.scratch import Workspace

log = logging.getLogger(__name__)

ACCEPTED_TABLE = "flights_accepted"
QUARANTINE_TABLE = "flights_quarantine"


def ingest(lake: Lake, source: str, multiline: bool = False) -> dict[str, int]:
    """Overwrite the three Bronze tables with the CSV files in ``source``; return their row counts.

    Each file is parsed once into scratch storage, with violations counted in the same pass. The
    lake is only modified if all three pass the rules of
    :func:`~aerolake.quality.files.check_deliveries`. In addition, date parts must be integers,
    because any other value would be stored as a null key.
    """
    spark = lake.spark
    delivery = open_delivery(lake.spark, source)
    with Workspace(spark, "ingest") as workspace:

        def parse_table(table: SourceTable) -> tuple[DataFrame, dict]:
            return _parse_source_file(spark, delivery, table, multiline, workspace)

        parsed = run_concurrently(spark, parse_table, SOURCE_TABLES)
        metrics_by_file = {
            table.file_name: metrics
            for table, (_, metrics) in zip(SOURCE_TABLES, parsed)
        }
        file_statuses = get_file_statuses(spark, delivery, metrics_by_file).collect()
        for file in file_statuses:
            log.info("%s: %s, %s bytes", file.file_name, file.status, file.size_bytes)
        if failures := {
            file.file_name: file.status for file in file_statuses if file.status != "ok"
        }:
            raise DataQualityError(f"{source} can't be loaded: {failures}")

        for source_table, (staged_df, metrics) in zip(SOURCE_TABLES, parsed):
            table = lake.bronze(source_table.name)
            missing_columns = undelivered_columns([delivery], source_table)
            table.take_over(
                workspace.path_of(staged_df), dict(staged_df.dtypes), missing_columns
            )
            log.info("%s: %d rows loaded", table.name, metrics["records"])
    return {
        table.name: metrics_by_file[table.file_name]["records"]
        for table in SOURCE_TABLES
    }


def _parse_source_file(
    spark: SparkSession,
    delivery: Delivery,
    table: SourceTable,
    multiline: bool,
    workspace: Workspace,
) -> tuple[DataFrame, dict]:
    """Stage a file's typed records and return them with the metrics that determine its status."""
    missing_columns = undelivered_columns([delivery], table)
    has_missing_key = any_of(
        is_missing(key) for key in table.keys if key not in missing_columns
    )
    is_mistyped = (
        f"NOT {all_not_null(DATE_PARTS)}"
        if table is FLIGHTS
        else is_number("iata_code")
    )
    metric_exprs = alias_exprs(
        records="count(*)",
        null_keys="count_if(_lacks_key)",
        mistyped=f"count_if({is_mistyped})",
    )
    typed_df = read_typed(
        spark, [delivery], table, multiline, _lacks_key=has_missing_key
    )
    observation = Observation()
    return (
        workspace.store(
            typed_df.observe(observation, *metric_exprs).drop(FOLDER, "_lacks_key")
        ),
        observation.get,
    )


def quarantine(lake: Lake, raw_flights: DataFrame) -> None:
    """Write raw flights that pass every record rule to the accepted table; quarantine the rest.

    Both tables keep the original values, and the quarantine table adds a flag per rule. Codes are
    validated against the Bronze lookup tables.
    """
    lookups = {name: lake.bronze(name).read() for name in ("airlines", "airports")}
    flagged_df = with_faults(raw_flights, lookups)
    is_invalid = any_of(FAULTS)
    outputs = {
        ACCEPTED_TABLE: flagged_df.filter(f"NOT {is_invalid}").drop(*FAULTS),
        QUARANTINE_TABLE: flagged_df.filter(is_invalid),
    }
    run_concurrently(
        lake.spark, lambda name: lake.bronze(name).overwrite(outputs[name]), outputs
    )
