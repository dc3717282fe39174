"""Registry of standard reports by name, each reading from the appropriate lake layer."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerolake.operators.summaries import MONTHLY
from aerolake.plans.gold import GOLD_TABLE
from aerolake.plans.refresh import reconcile
from aerolake.quality.consistency import check_consistency
from aerolake.regression import inference, residuals
from aerolake.regression.design import describe_variables
from aerolake.regression.least_squares import FittedModel
from aerolake.regression.robust import huber_table
from aerolake.regression.scoring import fit_on_gold
from aerolake.reports import (
    cancellations,
    delays,
    departures,
    network,
    routes,
    sketches,
    trends,
)
from aerolake.sources.lake import ROW_POSITION_EXPR, Lake

Report = Callable[[Lake], DataFrame]


def read_bronze_flights(lake: Lake) -> DataFrame:
    """Read Bronze flights, filling any null ``record_id`` with a surrogate key."""
    record_id = expr(f"coalesce(record_id, {ROW_POSITION_EXPR})")
    return lake.bronze("flights").read().withColumn("record_id", record_id)


def _make_flights_report(
    report: Callable[..., DataFrame], *lookup_tables: str
) -> Report:
    return lambda lake: report(
        read_bronze_flights(lake), *(lake.bronze(name).read() for name in lookup_tables)
    )


def _make_gold_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda lake: report(lake.gold(GOLD_TABLE).read())


def _make_delay_model_report(report: Callable[[FittedModel], DataFrame]) -> Report:
    return lambda lake: report(fit_on_gold(lake))


REPORTS: dict[str, Report] = {
    "row_counts": reconcile,
    "check_consistency": _make_flights_report(check_consistency),
    "top_routes": _make_flights_report(routes.top_routes),
    "top_routes_per_airline": _make_flights_report(routes.top_routes_per_airline),
    "approx_busy_routes": _make_flights_report(routes.busy_routes),
    "airline_routes": _make_flights_report(routes.airline_routes, "airlines"),
    "top_cancellation_rates": _make_flights_report(
        cancellations.top_cancellation_rates, "airlines"
    ),
    "cancellations_by_cause": _make_flights_report(
        cancellations.cancellations_by_cause
    ),
    "labelled_cancellations": _make_flights_report(
        cancellations.labelled_cancellations
    ),
    "avg_delay_by_month": _make_flights_report(delays.avg_delay_by_month),
    "top_weather_airports": _make_flights_report(delays.top_weather_airports),
    "worst_arrival_per_airline": _make_flights_report(
        delays.worst_arrival_per_airline, "airlines"
    ),
    "airline_scorecard": _make_flights_report(delays.airline_scorecard, "airlines"),
    "aircraft_delay_chains": _make_flights_report(delays.aircraft_delay_chains),
    "state_delay_causes": _make_gold_report(delays.state_delay_causes),
    "first_departures_all_airports": _make_flights_report(
        departures.first_departures_all_airports
    ),
    "month_over_month": lambda lake: trends.month_over_month(
        lake.silver(MONTHLY.name).read()
    ),
    "route_month_over_month": _make_flights_report(trends.route_month_over_month),
    "airport_rolling_punctuality": _make_flights_report(
        trends.airport_rolling_punctuality
    ),
    "approx_delay_quantiles": _make_flights_report(sketches.delay_quantiles),
    "approx_distinct_counts": _make_flights_report(sketches.distinct_counts),
    "route_min_legs": _make_flights_report(network.route_min_legs),
    "airport_pagerank": _make_flights_report(network.airport_pagerank),
    "describe_delays": _make_gold_report(describe_variables),
    "ols_summary": _make_delay_model_report(inference.fit_summary),
    "ols_metrics": _make_delay_model_report(residuals.error_metrics),
    "ols_diagnostics": _make_delay_model_report(residuals.residual_tests),
    "ols_robust_errors": _make_delay_model_report(residuals.robust_errors),
    "feature_collinearity": _make_delay_model_report(inference.collinearity),
    "residual_sample": _make_delay_model_report(residuals.residual_sample),
    "residual_spread": _make_delay_model_report(residuals.residual_spread),
    "residual_qq": _make_delay_model_report(residuals.normal_plot),
    "approx_residual_qq": _make_delay_model_report(residuals.approximate_normal_plot),
    "robust_delay_regression": _make_delay_model_report(huber_table),
}
