"""Approximate metrics per airport.

Each task pre-aggregates its rows into bounded-size sketches. Only the sketches are shuffled, so
hub airports do not skew the final aggregation.
"""

from pyspark.sql import DataFrame

from aerolake.functions.flights import IS_FLOWN, IS_OPERATED
from aerolake.functions.sql import array_literal, inline_rows, alias_exprs, text_literal

DELAY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def delay_quantiles(flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quartiles and tail quantiles of departure and arrival delays per origin airport.

    Each quantile is an observed value with a relative rank error of at most ``rank_error``.
    """
    delay_columns = ("departure_delay", "arrival_delay")
    probabilities = array_literal(DELAY_QUANTILES.values())
    accuracy = round(1 / rank_error)
    agg_exprs = alias_exprs(
        **{f"{name}_count": f"count({name})" for name in delay_columns},
        **{
            name: f"percentile_approx({name}, {probabilities}, {accuracy})"
            for name in delay_columns
        },
    )
    unpivot_expr = inline_rows(
        {
            "column_name": text_literal(name),
            "n_values": f"{name}_count",
            **{
                label: f"{name}[{index}]" for index, label in enumerate(DELAY_QUANTILES)
            },
        }
        for name in delay_columns
    )
    return (
        flights.filter(IS_OPERATED)
        .groupBy("origin_airport")
        .agg(*agg_exprs)
        .selectExpr("origin_airport", unpivot_expr)
        .filter("n_values > 0")
    )


def distinct_counts(flights: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct aircraft and flight numbers for each airport, per year and overall.

    Uses HyperLogLog with ``2 ** precision`` registers; the default gives about 1% error. The
    overall row has a null year and merges the yearly sketches, so flights are scanned only once.
    """
    # Hash the values first, because the sketch ignores empty strings.
    hash_exprs = {
        "aircraft": "if(tail_number IS NULL, NULL, xxhash64(tail_number))",
        "services": "if(flight_number IS NULL, NULL, xxhash64(airline, flight_number))",
    }
    sketches = {name: f"hll_sketch_agg({name}, {precision:d})" for name in hash_exprs}
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}, true))" for name in hash_exprs
    }
    return (
        flights.filter(IS_FLOWN)
        .select("origin_airport", "year", *alias_exprs(**hash_exprs))
        .groupBy("origin_airport", "year")
        .agg(*alias_exprs(flights="count(*)", **sketches))
        .groupingSets(
            [["origin_airport", "year"], ["origin_airport"]], "origin_airport", "year"
        )
        .agg(*alias_exprs(total_flights="sum(flights)", **estimates))
    )
