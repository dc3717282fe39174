"""Repair airport codes missing from the airports table by inferring them from recurring flights.

A *service* is one route endpoint (origin or destination) of an airline's flight number. Each flight
with an unlisted code at an endpoint votes for the most frequent listed airport of that service.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from aerolake.functions.sql import inline_rows, alias_exprs, text_literal
from aerolake.operators.joins import lookup_join, with_is_listed
from aerolake.sources.lake import Lake

REPAIRS_TABLE = "airport_code_repairs"
REPAIRED_TABLE = "flights_repaired"

_ROUTE_ENDPOINTS = ("origin", "destination")
_SERVICE_KEYS = ("airline", "flight_number", "side")


def repair(lake: Lake) -> None:
    """Resolve unlisted codes in Bronze flights; write the mapping and repaired flights to Silver."""
    flights = lake.bronze("flights").read()
    airports = lake.bronze("airports").read()
    repairs_table = lake.silver(REPAIRS_TABLE)
    repairs_table.overwrite(resolve_codes(flights, airports))
    lake.silver(REPAIRED_TABLE).overwrite(
        with_repaired_codes(flights, airports, repairs_table.read())
    )


def resolve_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Map each unlisted ``code`` to the ``airport`` with more than half of ``all_votes``, if any.

    Flights are pre-aggregated by service and code, so the windows process one row per code.
    """
    endpoints_sql = inline_rows(
        {"side": text_literal(endpoint), "code": f"{endpoint}_airport"}
        for endpoint in _ROUTE_ENDPOINTS
    )
    services = flights.filter("flight_number IS NOT NULL").selectExpr(
        *_SERVICE_KEYS[:2], endpoints_sql
    )
    code_counts = with_is_listed(
        services.groupBy(*_SERVICE_KEYS, "code").count(), "code", airports, "listed"
    )
    most_frequent_sql = f"min(if(listed, struct(-count, code), NULL)) OVER (PARTITION BY {', '.join(_SERVICE_KEYS)})"
    return (
        code_counts.selectExpr("*", f"({most_frequent_sql}).code AS airport")
        .filter("NOT listed AND airport IS NOT NULL")
        .groupBy("code", "airport")
        .agg(*alias_exprs(votes="sum(count)"))
        .selectExpr("*", "sum(votes) OVER (PARTITION BY code) AS all_votes")
        .filter("2 * votes > all_votes")
    )


def with_repaired_codes(
    flights: DataFrame, airports: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Replace resolved codes; add a status per endpoint: ``listed``, ``repaired`` or ``unknown``."""
    code_mapping = repairs.selectExpr("code", "airport AS _meant")
    status_sql = "if(_listed, 'listed', if(_meant IS NULL, 'unknown', 'repaired'))"
    for endpoint in _ROUTE_ENDPOINTS:
        code_column = f"{endpoint}_airport"
        flights = with_is_listed(flights, code_column, airports, "_listed")
        flights = lookup_join(flights, code_mapping, {code_column: "code"})
        updates = {
            code_column: coalesce("_meant", code_column),
            f"{endpoint}_status": expr(status_sql),
        }
        flights = flights.withColumns(updates).drop("_listed", "_meant")
    return flights
