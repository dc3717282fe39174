"""Definitions of the Silver summary tables.

Each summary is built from sums and counts, which are additive across batches, with ratios computed
last. The same definition therefore works for full builds, incremental merges and streaming.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerolake.functions import flights as flight
from aerolake.functions.ratios import percent, ratio
from aerolake.functions.sql import alias_exprs, text_literal
from aerolake.schemas import DATE_PARTS

AGGREGATE_EXPRS = {
    "total_flights": "count(*)",
    "total_departures": "count(*)",
    "total_delayed": f"count_if({flight.IS_DELAYED})",
    "total_cancelled": f"count_if({flight.IS_CANCELLED})",
    "_on_time": f"count_if({flight.IS_ON_TIME})",
    "_arrivals": "count(arrival_delay)",
    "_arrival_minutes": "sum(arrival_delay)",
    "_flown_departures": f"count({flight.FLOWN_DEPARTURE_DELAY})",
    "_flown_departure_minutes": f"sum({flight.FLOWN_DEPARTURE_DELAY})",
    "_flown_arrivals": f"count({flight.FLOWN_ARRIVAL_DELAY})",
    "_flown_arrival_minutes": f"sum({flight.FLOWN_ARRIVAL_DELAY})",
    "_late_departure_minutes": f"sum({flight.POSITIVE_DEPARTURE_DELAY})",
    "_weather_minutes": "sum(weather_delay)",
}
"""Additive flight measures. Those with a leading underscore are only used to compute ratios."""


@dataclass(frozen=True)
class SummarySpec:
    """Specification of a summary table with one row per combination of ``keys``.

    Use ``dataclasses.replace`` to create a variant, for example with the year added to the keys or
    a different on-time threshold.

    Attributes:
        totals: SQL expression for each additive measure, as in :data:`AGGREGATE_EXPRS`.
        ratios: SQL expression for each metric derived from the totals.
        partition_by: partition column of the stored table, if any.
    """

    name: str
    keys: tuple[str, ...]
    totals: Mapping[str, str]
    ratios: Mapping[str, str]
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The table's public column names."""
        public_totals = (name for name in self.totals if not name.startswith("_"))
        return [*self.keys, *public_totals, *self.ratios]

    def of(self, flights: DataFrame) -> DataFrame:
        """Aggregate ``flights`` and return the summary's public columns."""
        return self.partial(flights).selectExpr(*self.columns)

    def partial(self, flights: DataFrame) -> DataFrame:
        """Aggregate ``flights``, keeping internal totals so the result can be merged later."""
        return self.with_ratios(
            flights.groupBy(*self.keys).agg(*alias_exprs(**self.totals))
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Re-aggregate a union of partial summaries. Null keys are grouped like any other value."""
        sum_exprs = alias_exprs(**{name: f"sum({name})" for name in self.totals})
        return self.with_ratios(partials_df.groupBy(*self.keys).agg(*sum_exprs))

    def with_ratios(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select("*", *alias_exprs(**self.ratios))


def _get_aggregate_exprs(*names: str) -> dict[str, str]:
    return {name: AGGREGATE_EXPRS[name] for name in names}


_OUTCOME_TOTALS = ("total_delayed", "total_cancelled")
_OPERATED_DEPARTURE_TOTALS = ("_flown_departure_minutes", "_flown_departures")
_OPERATED_ARRIVAL_TOTALS = ("_flown_arrival_minutes", "_flown_arrivals")
_ALL_ARRIVAL_TOTALS = ("_arrival_minutes", "_arrivals")
_WEATHER_TOTALS = ("_weather_minutes", "_late_departure_minutes")

DAILY = SummarySpec(
    name="flights_daily",
    keys=DATE_PARTS,
    totals=_get_aggregate_exprs(
        "total_flights",
        *_OUTCOME_TOTALS,
        *_OPERATED_DEPARTURE_TOTALS,
        *_OPERATED_ARRIVAL_TOTALS,
    ),
    ratios={
        "avg_departure_delay": ratio(*_OPERATED_DEPARTURE_TOTALS),
        "avg_arrival_delay": ratio(*_OPERATED_ARRIVAL_TOTALS),
    },
    partition_by="month",
)
"""Daily summary. Cancelled flights are counted, possibly as delayed, but excluded from averages."""

MONTHLY = SummarySpec(
    name="flights_monthly",
    keys=("month", "airline"),
    totals=_get_aggregate_exprs(
        "total_flights", *_OUTCOME_TOTALS, *_ALL_ARRIVAL_TOTALS, "_on_time"
    ),
    ratios={
        "avg_arrival_delay": ratio(*_ALL_ARRIVAL_TOTALS),
        "on_time_pct": percent("_on_time", "total_flights"),
    },
)
"""Summary by month of the year and airline. Flights that never arrived do not count as on time."""

BY_AIRPORT = SummarySpec(
    name="flights_by_airport",
    keys=("origin_airport",),
    totals=_get_aggregate_exprs(
        "total_departures",
        *_OUTCOME_TOTALS,
        *_OPERATED_DEPARTURE_TOTALS,
        *_WEATHER_TOTALS,
    ),
    ratios={
        "avg_departure_delay": ratio(*_OPERATED_DEPARTURE_TOTALS),
        "pct_weather_delay": f"coalesce({percent(*_WEATHER_TOTALS)}, 0)",
    },
)
"""Summary by origin. Weather delay is recorded on arrival, so its percentage can exceed 100."""

HOURLY = SummarySpec(
    name="flights_hourly",
    keys=("origin_airport", "flight_date", "hour"),
    totals=_get_aggregate_exprs("total_flights", *_OUTCOME_TOTALS),
    ratios={},
)
"""Summary by origin and scheduled hour. Apply :func:`with_scheduled_hour` to the input first."""


def with_scheduled_hour(flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` and ``hour``, dropping flights with an invalid date or scheduled time."""
    return (
        flights.select(
            "*",
            *alias_exprs(
                flight_date=flight.FLIGHT_DATE, _clock=flight.SCHEDULED_DEPARTURE_HHMM
            ),
        )
        .filter("flight_date IS NOT NULL AND _clock < 2400 AND _clock % 100 < 60")
        .selectExpr("* EXCEPT (_clock)", "int(_clock div 100) AS hour")
    )


def compute_combined_totals(
    flights: DataFrame, summaries: Sequence[SummarySpec], **extra_totals: str
) -> DataFrame:
    """Compute several summaries' totals in one scan, tagging each row with its ``table_name``."""
    keys = list(dict.fromkeys(key for summary in summaries for key in summary.keys))
    totals = {
        name: sql for summary in summaries for name, sql in summary.totals.items()
    }
    if any(not summary.totals.items() <= totals.items() for summary in summaries):
        raise ValueError(
            "summaries that are built together must agree on what a total means"
        )

    def build_grouping_condition(summary: SummarySpec) -> str:
        return " AND ".join(
            f"grouping({key}) = {int(key not in summary.keys)}" for key in keys
        )

    when_clauses = " ".join(
        f"WHEN {build_grouping_condition(summary)} THEN {text_literal(summary.name)}"
        for summary in summaries
    )
    return flights.groupingSets(
        [list(summary.keys) for summary in summaries], *keys
    ).agg(*alias_exprs(table_name=f"CASE {when_clauses} END", **totals, **extra_totals))
