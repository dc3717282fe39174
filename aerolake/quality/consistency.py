"""Detect invalid or contradictory flight records that pass ingestion checks but distort metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerolake.functions import flights as flight
from aerolake.functions.sql import all_not_null, inline_rows, text_literal
from aerolake.quality.enforcement import fail_if_any
from aerolake.schemas import DELAY_CAUSE_COLUMNS

_CANCELLATION_CODES_SQL = ", ".join(map(text_literal, flight.CANCELLATION_CAUSES))
_REQUIRES_DELAY_CAUSES = (
    f"{flight.IS_OPERATED} AND arrival_delay >= {flight.ON_TIME_MINUTES}"
)

RULES = {
    "impossible_date": f"{flight.FLIGHT_DATE} IS NULL",
    "bad_clock": "(_clock < 2400 AND _clock % 100 < 60) IS NOT TRUE",
    "bad_flag": "cancelled NOT IN (0, 1)",
    "missing_reason": f"{flight.IS_CANCELLED} AND cancellation_reason IS NULL",
    "stray_reason": f"{flight.IS_FLOWN} AND cancellation_reason IS NOT NULL",
    "unknown_reason": f"cancellation_reason NOT IN ({_CANCELLATION_CODES_SQL})",
    "cancelled_arrival": f"{flight.IS_CANCELLED} AND arrival_delay IS NOT NULL",
    "missing_causes": f"{_REQUIRES_DELAY_CAUSES} AND NOT {all_not_null(DELAY_CAUSE_COLUMNS)}",
}
"""SQL predicates by rule name; each is true when a flight violates the rule."""


def check_consistency(flights: DataFrame, enforce: bool = False) -> DataFrame:
    """Report the violation count and lowest failing record ID per airline and rule, in one scan."""
    flagged_df = flights.withColumn(
        "_clock", expr(flight.SCHEDULED_DEPARTURE_HHMM)
    ).selectExpr(
        "airline",
        "record_id",
        *(f"{condition} AS {rule}" for rule, condition in RULES.items()),
    )
    rule_metrics_sql = inline_rows(
        {
            "rule": text_literal(rule),
            "total_flights": "count(*)",
            "violations": f"count_if({rule})",
            "first_record_id": f"min(if({rule}, record_id, NULL))",
        }
        for rule in RULES
    )
    report = flagged_df.groupBy("airline").agg(expr(rule_metrics_sql))
    if enforce:
        fail_if_any(
            report, "violations > 0", "flights are impossible or contradict themselves"
        )
    return report
