"""Run a full refresh of the lake and reconcile counts across its layers."""

from pyspark.sql import DataFrame

from aerolake.functions.flights import IS_CANCELLED
from aerolake.functions.sql import alias_exprs, text_literal
from aerolake.operators.stacking import union_by_name
from aerolake.operators.summaries import AGGREGATE_EXPRS
from aerolake.plans import bronze, gold, late_batches, silver
from aerolake.sources.lake import Lake, Table

_COUNT_COLUMNS = ("total_flights", "total_delayed", "total_cancelled")
_FLIGHT_COUNT_EXPRS = ("count(*)", f"count_if({IS_CANCELLED})")
_NULL_COUNT_EXPRS = ("bigint(NULL)", "bigint(NULL)")

# SQL expressions for each table's flight count and cancellation count.
_COUNT_EXPRS_BY_TABLE = {
    ("bronze", "flights"): _FLIGHT_COUNT_EXPRS,
    ("bronze", "airlines"): _NULL_COUNT_EXPRS,
    ("bronze", "airports"): _NULL_COUNT_EXPRS,
    ("silver", "flights_daily"): ("sum(total_flights)", "sum(total_cancelled)"),
    ("silver", "flights_monthly"): ("sum(total_flights)", "sum(total_cancelled)"),
    ("silver", "flights_by_airport"): ("sum(total_departures)", "sum(total_cancelled)"),
    ("gold", gold.GOLD_TABLE): _FLIGHT_COUNT_EXPRS,
}


def refresh(lake: Lake, source: str, multiline: bool = False) -> DataFrame:
    """Build Bronze from the CSV files in ``source``, then Silver and Gold, and reconcile them.

    If a layer fails, downstream layers are not built. Every layer overwrites its tables, so a
    retry produces the same result as an uninterrupted run.
    """
    bronze.ingest(lake, source, multiline)
    silver.build(lake)
    gold.build(lake)
    return reconcile(lake)


def reconcile(lake: Lake) -> DataFrame:
    """Return the row, flight and cancellation counts of each stored table.

    Bronze and Silver totals should match. Gold totals are higher if duplicate codes in a lookup
    table cause join fan-out.
    """

    def compute_counts(layer: str, name: str) -> DataFrame:
        flights_sql, cancelled_sql = _COUNT_EXPRS_BY_TABLE[layer, name]
        select_exprs = alias_exprs(
            layer=text_literal(layer),
            table_name=text_literal(name),
            row_count="count(*)",
            total_flights=flights_sql,
            total_cancelled=cancelled_sql,
        )
        return lake.table(layer, name).read().select(*select_exprs)

    return union_by_name(
        compute_counts(layer, name) for layer, name in _COUNT_EXPRS_BY_TABLE
    )


def reconcile_by_month(lake: Lake) -> DataFrame:
    """Return row and flight counts per month for each stored table of flight data.

    Use this to find the months in which layers diverge. The per-airport table has a null month.
    """

    def compute_counts(table: Table) -> DataFrame:
        df = table.read().withColumnRenamed("total_departures", "total_flights")
        is_summary = "total_flights" in df.columns
        month_sql = "month" if "month" in df.columns else "int(NULL)"
        group_keys = alias_exprs(
            table_name=text_literal(table.name.rpartition(".")[2]), month=month_sql
        )
        agg_exprs = {
            name: f"sum({name})" if is_summary else AGGREGATE_EXPRS[name]
            for name in _COUNT_COLUMNS
        }
        return df.groupBy(*group_keys).agg(
            *alias_exprs(row_count="count(*)", **agg_exprs)
        )

    tables = [
        lake.table(*key)
        for key, exprs in _COUNT_EXPRS_BY_TABLE.items()
        if exprs != _NULL_COUNT_EXPRS
    ]
    rejected_table = lake.bronze(late_batches.REJECTED_TABLE)
    return union_by_name(
        map(
            compute_counts,
            [*tables, rejected_table] if rejected_table.exists() else tables,
        )
    )
