"""Silver layer: daily, monthly and per-airport summaries of Bronze flights."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from aerolake.errors import DataQualityError
from aerolake.functions.sql import all_not_null, alias_exprs, text_literal
from aerolake.operators.summaries import (
    BY_AIRPORT,
    DAILY,
    MONTHLY,
    SummarySpec,
    compute_combined_totals,
)
from aerolake.quality.enforcement import require_columns
from aerolake.schemas import SILVER_KEYS
from aerolake.session import run_concurrently
from aerolake.sources.lake import Lake
from aerolake.sources.scratch import materialize

log = logging.getLogger(__name__)

SUMMARIES = (DAILY, MONTHLY, BY_AIRPORT)
INPUT_COLUMNS = (*SILVER_KEYS, "departure_delay", "arrival_delay", "weather_delay")


def build(lake: Lake, summaries: Sequence[SummarySpec] = SUMMARIES) -> dict[str, int]:
    """Build and publish Silver tables from Bronze flights; return their row counts.

    A single scan of Bronze feeds all tables and the null key check. Nothing is published unless
    the input and every output pass validation.
    """
    source = lake.bronze("flights")
    flights = source.read()
    require_columns(flights.drop(*source.undelivered), INPUT_COLUMNS, source.name)
    flights = flights.selectExpr("*", f"NOT {all_not_null(SILVER_KEYS)} AS _lacks_key")
    totals = compute_combined_totals(
        flights, summaries, _keyless="count_if(_lacks_key)"
    )
    observation = Observation()
    metric_exprs = {summary.name: _build_counts_sql(summary) for summary in summaries}
    totals = materialize(
        totals.observe(observation, *alias_exprs(**metric_exprs)), "silver-totals"
    )

    row_counts = {}
    for name, (row_count, null_key_count) in observation.get.items():
        if null_key_count:
            raise DataQualityError(
                f"{null_key_count} rows of {source.name} lack one of {SILVER_KEYS}"
            )
        row_counts[name] = row_count

    outputs = {}
    for summary in summaries:
        if not row_counts[summary.name]:
            raise DataQualityError(f"{source.name} has no rows for {summary.name}")
        summary_df = summary.with_ratios(
            totals.filter(f"table_name = {text_literal(summary.name)}")
        )
        require_columns(summary_df, summary.columns, summary.name)
        outputs[summary.name] = summary_df.selectExpr(*summary.columns)

    run_concurrently(
        lake.spark, lambda spec: publish(lake, spec, outputs[spec.name]), summaries
    )
    for name, row_count in row_counts.items():
        log.info("%s: %d rows written", lake.silver(name).name, row_count)
    return row_counts


def publish(lake: Lake, summary: SummarySpec, rows: DataFrame) -> None:
    """Write a summary table. If it is partitioned, overwrite only the partitions in ``rows``.

    A month partition of the daily table spans all years, so ``rows`` must include that month's
    data for every year.
    """
    table = lake.silver(summary.name)
    if partition_column := summary.partition_by:
        table.replace_partitions(rows.repartition(partition_column), partition_column)
    else:
        table.overwrite(rows)


def _build_counts_sql(summary: SummarySpec) -> str:
    """Build SQL that counts a summary's rows and null-key flights in the combined totals."""
    matches_summary = f"table_name = {text_literal(summary.name)}"
    return (
        f"array(count_if({matches_summary}), sum(if({matches_summary}, _keyless, 0)))"
    )
