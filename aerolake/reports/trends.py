"""Trend reports. Window functions run over daily or monthly aggregates, never raw flights."""

from pyspark.sql import DataFrame

from aerolake.functions import flights as flight
from aerolake.functions.ratios import percent, ratio, rounded_percent
from aerolake.functions.sql import alias_exprs
from aerolake.operators.summaries import AGGREGATE_EXPRS
from aerolake.schemas import DATE_PARTS, ROUTE_COLUMNS

_DIFFERENCE_EXPR = "total_vuelos - vuelos_mes_anterior"
_CHANGE_EXPRS = (
    f"{_DIFFERENCE_EXPR} AS variacion_absoluta",
    f"{rounded_percent(_DIFFERENCE_EXPR, 'vuelos_mes_anterior')} AS variacion_pct",
)


def monthly_demand(monthly_df: DataFrame) -> DataFrame:
    """Roll up the monthly Silver table across airlines into ``month`` and ``total_vuelos``."""
    return monthly_df.groupBy("month").agg(
        *alias_exprs(total_vuelos="sum(total_flights)")
    )


def month_over_month(monthly_df: DataFrame) -> DataFrame:
    """Compare each month's flight count in the Silver table with the previous available month."""
    return (
        monthly_demand(monthly_df)
        .selectExpr(
            "*", "lag(total_vuelos) OVER (ORDER BY month) AS vuelos_mes_anterior"
        )
        .selectExpr("*", *_CHANGE_EXPRS, f"{flight.MONTH_LABEL} AS mes_nombre")
        .orderBy("month")
    )


def route_month_over_month(flights: DataFrame) -> DataFrame:
    """Compare each route's flight count per calendar month with its previous month with flights."""
    route_window = (
        "OVER (PARTITION BY origin_airport, destination_airport ORDER BY year, month)"
    )
    return (
        flights.filter("month BETWEEN 1 AND 12")
        .groupBy(*ROUTE_COLUMNS, "year", "month")
        .agg(*alias_exprs(total_vuelos="count(*)"))
        .selectExpr(
            "*",
            f"lag(total_vuelos) {route_window} AS vuelos_mes_anterior",
            f"int(year * 12L + month - lag(year * 12L + month) {route_window}) AS months_since",
        )
        .selectExpr("*", *_CHANGE_EXPRS)
    )


def airport_rolling_punctuality(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute punctuality over a trailing ``days``-day window per airport and date with flights."""
    base_metrics = (
        "total_flights",
        "total_cancelled",
        "_on_time",
        "_flown_departures",
        "_flown_departure_minutes",
    )
    window_spec = (
        "PARTITION BY origin_airport ORDER BY unix_date(flight_date) "
        f"RANGE BETWEEN {days - 1:d} PRECEDING AND CURRENT ROW"
    )
    rolling_sums = {name: f"sum({name}) OVER ({window_spec})" for name in base_metrics}
    output_metrics = {
        "flights": "total_flights",
        "cancelled": "total_cancelled",
        "on_time_pct": percent("_on_time", "total_flights"),
        "avg_departure_delay": ratio("_flown_departure_minutes", "_flown_departures"),
    }
    return (
        flights.groupBy("origin_airport", *DATE_PARTS)
        .agg(
            *alias_exprs(
                flight_date=flight.FLIGHT_DATE,
                **{name: AGGREGATE_EXPRS[name] for name in base_metrics},
            )
        )
        .filter("flight_date IS NOT NULL")
        .select(
            "origin_airport",
            "flight_date",
            *alias_exprs(that_day="total_flights", **rolling_sums),
        )
        .selectExpr(
            "origin_airport",
            "flight_date",
            "that_day AS total_flights",
            *(f"{sql} AS {name}_{days}d" for name, sql in output_metrics.items()),
        )
    )
