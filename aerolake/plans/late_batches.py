"""Incrementally load late-arriving flights into an existing lake without a full rebuild."""

import logging
import operator
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from aerolake.functions.sql import all_not_null, alias_exprs
from aerolake.operators.enrich import GOLD_COLUMNS, denormalise
from aerolake.operators.stacking import union_by_name
from aerolake.operators.summaries import DAILY, SummarySpec
from aerolake.plans import silver
from aerolake.plans.gold import GOLD_TABLE
from aerolake.quality.enforcement import require_columns
from aerolake.schemas import ALL_KEYS, FLIGHT_SCHEMA, SILVER_KEYS
from aerolake.session import run_concurrently
from aerolake.sources.lake import Lake
from aerolake.sources.merging import MergedTable
from aerolake.sources.scratch import Workspace

log = logging.getLogger(__name__)

REJECTED_TABLE = "late_refused"

_INPUT_COLUMNS = [
    name for name in FLIGHT_SCHEMA if name in (*GOLD_COLUMNS, *silver.INPUT_COLUMNS)
]


class Batch(NamedTuple):
    number: int
    size: int
    rows: DataFrame


def iter_batches(late_flights: DataFrame) -> Iterator[Batch]:
    """Yield batches of late flights in ascending ``batch_no`` order."""
    for number, size in sorted(late_flights.groupBy("batch_no").count().collect()):
        yield Batch(number, size, late_flights.filter(f"batch_no = {number}"))


def append_to_bronze(lake: Lake, late_flights: DataFrame) -> list[int]:
    """Append the batches that are not yet in Bronze flights; return their batch numbers.

    Columns are matched by name, and files from earlier loads are not modified. Logs the running
    row count.
    """
    table = lake.bronze("flights")
    appended_batches = []
    total_rows = table.read().count()
    for batch in iter_batches(late_flights):
        if table.append_batch(batch.rows, str(batch.number)):
            appended_batches.append(batch.number)
            total_rows += batch.size
            log.info("%s: %d rows after batch %d", table.name, total_rows, batch.number)
        else:
            log.info("%s already holds batch %d", table.name, batch.number)
    return appended_batches


def refresh_daily(lake: Lake, late_flights: DataFrame) -> list[int]:
    """Recompute the daily table's month partitions affected by late flights; return those months.

    The new aggregates cover Bronze flights plus ``late_flights``, which must be all late flights
    not yet in Bronze. Late rows with a null key are rejected, and their count is logged. Rows in an
    overwritten partition are flagged ``refreshed``; files of other months are not modified.
    """
    has_keys = all_not_null(SILVER_KEYS)
    month_counts = (
        late_flights.groupBy(*alias_exprs(accepted=has_keys), "month").count().collect()
    )
    months = sorted(row.month for row in month_counts if row.accepted)
    rejected_count = sum(row["count"] for row in month_counts if not row.accepted)
    log.info(
        "refreshing months %s; refused %d late flights with a null key",
        months,
        rejected_count,
    )
    if months:
        flights = union_by_name(
            [lake.bronze("flights").read(), late_flights.filter(has_keys)]
        )
        daily_df = DAILY.of(flights.filter(flights.month.isin(months)))
        silver.publish(lake, DAILY, daily_df.selectExpr("*", "true AS refreshed"))
    return months


def running_summary(lake: Lake, summary: SummarySpec) -> MergedTable:
    """Open a Silver table for incremental merges.

    The first call after a build re-aggregates Bronze flights to store the sums that the ratios are
    derived from. Late batches already in Bronze are merged under their own batch numbers to avoid
    double counting. Without a Bronze layer, the table starts empty.
    """
    merged = MergedTable(lake.silver(summary.name), summary.merge)
    bronze_table = lake.bronze("flights")
    if not bronze_table.exists():
        return merged
    flights = bronze_table.read()
    if "batch_no" not in flights.columns:
        merged.merge(summary.partial(flights), "bronze")
    else:
        merged.merge(summary.partial(flights.filter("batch_no IS NULL")), "bronze")
        _merge_batches(merged, flights.filter("batch_no IS NOT NULL"), summary)
    return merged


def merge_into_silver(
    lake: Lake, late_flights: DataFrame, summary: SummarySpec
) -> list[int]:
    """Merge the batches not yet applied to a Silver table; return their batch numbers.

    Each merge reads only the batch and the stored summary, never earlier flights.
    """
    return _merge_batches(running_summary(lake, summary), late_flights, summary)


def apply_late_batches(lake: Lake, late_flights: DataFrame) -> None:
    """Apply late batches to every layer of an existing lake, with the same result as a rebuild.

    Records are deduplicated per batch, as duplicates share a batch. Records with a null key go to
    Bronze :data:`REJECTED_TABLE`. Every table tracks its applied batches, so replaying a batch is
    either a no-op or completes an interrupted run. Existing rows are not rewritten.
    """
    require_columns(
        late_flights, ("record_id", "batch_no", *_INPUT_COLUMNS), "the late flights"
    )
    bronze_table = lake.bronze("flights")
    gold_table = lake.gold(GOLD_TABLE)
    require_columns(gold_table.read(), GOLD_COLUMNS, gold_table.name)
    lookups = {name: lake.bronze(name).read() for name in ("airlines", "airports")}
    silver_tables = run_concurrently(
        lake.spark, partial(running_summary, lake), silver.SUMMARIES
    )
    for batch in iter_batches(late_flights):
        with Workspace(lake.spark, "catch-up") as workspace:
            deduplicated_df, batch_id = workspace.store(batch.rows.distinct()), str(
                batch.number
            )
            valid_batch = batch._replace(
                rows=deduplicated_df.filter(all_not_null(ALL_KEYS))
            )
            rejected_df = deduplicated_df.filter(f"NOT {all_not_null(ALL_KEYS)}")
            bronze_table.append_batch(valid_batch.rows, batch_id)
            write_tasks = [
                partial(
                    lake.bronze(REJECTED_TABLE).append_batch, rejected_df, batch_id
                ),
                partial(
                    gold_table.append_batch,
                    denormalise(valid_batch.rows, **lookups),
                    batch_id,
                ),
                *(
                    partial(_merge_batch, valid_batch, *pair)
                    for pair in zip(silver_tables, silver.SUMMARIES)
                ),
            ]
            run_concurrently(lake.spark, operator.call, write_tasks)
        log.info("all layers hold batch %d", batch.number)


def _merge_batches(
    merged: MergedTable, late_flights: DataFrame, summary: SummarySpec
) -> list[int]:
    return [
        batch.number
        for batch in iter_batches(late_flights)
        if _merge_batch(batch, merged, summary)
    ]


def _merge_batch(batch: Batch, merged: MergedTable, summary: SummarySpec) -> bool:
    return merged.merge(summary.partial(batch.rows), f"late-{batch.number}")
