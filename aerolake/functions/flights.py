"""SQL expressions for flight status predicates and derived dates and labels.

"Delayed" is not the opposite of "on time": the former refers to departure, the latter to arrival.
"""

from aerolake.functions.sql import text_literal

ON_TIME_MINUTES = 15

IS_DELAYED = "(departure_delay > 0)"
IS_ON_TIME = f"(arrival_delay <= {ON_TIME_MINUTES})"
IS_LATE = f"(arrival_delay > {ON_TIME_MINUTES})"
IS_CANCELLED = "(cancelled = 1)"

IS_FLOWN = "(cancelled IS DISTINCT FROM 1)"
"""Not marked as cancelled: a null or invalid flag counts as flown."""

IS_OPERATED = "(cancelled = 0)"
"""Explicitly marked as not cancelled, which is stricter than :data:`IS_FLOWN`."""

FLOWN_DEPARTURE_DELAY = f"if({IS_FLOWN}, departure_delay, NULL)"
FLOWN_ARRIVAL_DELAY = f"if({IS_FLOWN}, arrival_delay, NULL)"
POSITIVE_DEPARTURE_DELAY = f"if({IS_DELAYED}, departure_delay, 0)"

SCHEDULED_DEPARTURE_HHMM = r"if(scheduled_departure RLIKE r'^[0-9]{1,4}\z', try_cast(scheduled_departure AS int), NULL)"
"""The scheduled departure as an HHMM integer, so ``5`` sorts before ``1000``; null if malformed."""

IS_REAL_MONTH = "(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12)"

MONTH_START = f"if({IS_REAL_MONTH}, make_date(year, month, 1), NULL)"

_DAYS_IN_MONTH = f"dayofmonth(last_day({MONTH_START}))"

FLIGHT_DATE = (
    f"if(day >= 1 AND day <= {_DAYS_IN_MONTH}, make_date(year, month, day), NULL)"
)
"""The flight date, or null for an invalid date such as 30 February."""

ROUTE_LABEL = "concat(origin_airport, ' -> ', destination_airport)"

# Labels for the cancellation reason codes, and the Spanish month names used in reports.
CANCELLATION_CAUSES = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}
MONTH_NAMES = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)


def _decode(column: str, labels: dict[str, str] | dict[int, str]) -> str:
    branches = (
        f"WHEN {code!r} THEN {text_literal(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {' '.join(branches)} END"


CAUSE_LABEL = _decode("cancellation_reason", CANCELLATION_CAUSES)
MONTH_LABEL = _decode("month", dict(enumerate(MONTH_NAMES, start=1)))


def flag(condition: str) -> str:
    """Build SQL that returns 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"
