"""Incremental Bronze ingestion from delivery folders; each is loaded in full or not at all."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerolake.functions.sql import alias_exprs
from aerolake.operators.stacking import union_by_name
from aerolake.quality.files import check_deliveries
from aerolake.schemas import SOURCE_TABLES, SourceTable
from aerolake.session import run_concurrently
from aerolake.sources.csv_files import (
    FOLDER,
    Delivery,
    find_deliveries,
    read_typed,
    undelivered_columns,
)
from aerolake.sources.lake import Lake
from aerolake.sources.tables import create_local_df

log = logging.getLogger(__name__)

LEDGER_TABLE = "delivery_ledger"
"""Audit log of file checks: the ``attempt``, ``status``, and whether the delivery ``landed``."""


def ingest_deliveries(lake: Lake, root: str, multiline: bool = False) -> list[str]:
    """Ingest the pending folders under ``root`` that pass all checks; return their names.

    Each delivery is one partition of the three Bronze tables. It is recorded in the ledger only
    after all three are written, so a retry after an interruption overwrites the same partitions. A
    rejected delivery is revalidated on every run and ingested once it has been fixed.
    """
    spark = lake.spark
    ledger = lake.bronze(LEDGER_TABLE)
    ingested_folders, last_attempt = [], 0
    if ledger.exists():
        history_exprs = (
            "collect_set(folder) FILTER (WHERE landed)",
            "coalesce(max(attempt), 0)",
        )
        ingested_folders, last_attempt = (
            ledger.read().selectExpr(*history_exprs).first()
        )

    deliveries = find_deliveries(spark, root, skip=ingested_folders)
    report = check_deliveries(spark, deliveries, multiline=multiline)
    file_statuses = report.collect()
    rejected_folders = set()
    for file in file_statuses:
        if file.status != "ok":
            log.warning(
                "refused %s: %s is %s", file.folder, file.file_name, file.status
            )
            rejected_folders.add(file.folder)

    accepted = [
        delivery for delivery in deliveries if delivery.folder not in rejected_folders
    ]
    run_concurrently(
        spark,
        lambda table: _write_bronze_partitions(lake, accepted, table, multiline),
        SOURCE_TABLES,
    )

    attempt = last_attempt + 1
    entries = (
        {
            **file.asDict(),
            "attempt": attempt,
            "landed": file.folder not in rejected_folders,
        }
        for file in file_statuses
    )
    schema = {**dict(report.dtypes), "attempt": "int", "landed": "boolean"}
    ledger.append_batch(
        create_local_df(spark, entries, schema).coalesce(1), str(attempt)
    )
    return [delivery.folder for delivery in accepted]


def summarize_deliveries(lake: Lake) -> DataFrame:
    """Return the ingestion status and Bronze totals for each folder in the ledger."""
    count_columns = {
        "flights": "flight_rows",
        "airlines": "airline_rows",
        "airports": "airport_rows",
    }
    dfs = [lake.bronze(LEDGER_TABLE).read().select("folder", "landed")]
    for name, column in count_columns.items():
        delay_columns = ["departure_delay"] if name == "flights" else []
        dfs.append(
            lake.bronze(name)
            .read()
            .selectExpr("folder", f"1 AS {column}", *delay_columns)
        )
    agg_exprs = alias_exprs(
        landed="bool_or(landed) IS TRUE",
        **{column: f"count({column})" for column in count_columns.values()},
        departure_delay_sum="coalesce(sum(departure_delay), 0)",
    )
    return union_by_name(dfs).groupBy("folder").agg(*agg_exprs)


def _write_bronze_partitions(
    lake: Lake, deliveries: Sequence[Delivery], table: SourceTable, multiline: bool
) -> None:
    records = (
        read_typed(lake.spark, deliveries, table, multiline)
        .withColumnRenamed("folder", "source_folder")
        .withColumnRenamed(FOLDER, "folder")
    )
    missing_columns = undelivered_columns(deliveries, table)
    lake.bronze(table.name).replace_partitions(records, "folder", missing_columns)
