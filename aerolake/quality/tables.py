"""Table-level data quality checks: nulls, types, string lengths, and primary and foreign keys.

Each check evaluates all of its rules in a single pass over each table.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from aerolake.functions.cells import as_type, is_missing, is_number
from aerolake.functions.sql import (
    inline_rows,
    alias_exprs,
    quoted,
    select_wide,
    text_literal,
)
from aerolake.operators.duplicates import find_duplicate_keys
from aerolake.operators.joins import lookup_join
from aerolake.operators.stacking import union_by_name
from aerolake.quality.enforcement import fail_if_any
from aerolake.schemas import DATE_PARTS, FLIGHT_SCHEMA, FLIGHTS

Tables = Mapping[str, DataFrame]


def check_not_null(
    tables: Tables, keys: Mapping[str, Sequence[str]], enforce: bool = False
) -> DataFrame:
    """Count the missing values in each table's key columns. An empty table fails the check."""

    def build_metrics(df: DataFrame, column: str) -> dict[str, str]:
        col_sql = quoted(column)
        is_string = dict(df.dtypes)[column] == "string"
        return {
            "column_name": text_literal(column),
            "row_count": "count(*)",
            "violations": f"count_if({is_missing(col_sql) if is_string else f'{col_sql} IS NULL'})",
        }

    report = union_by_name(
        _build_report(name, df, (build_metrics(df, column) for column in keys[name]))
        for name, df in tables.items()
    ).selectExpr("*", "row_count > 0 AND violations = 0 AS passed")
    if enforce:
        fail_if_any(report, "NOT passed", "keys are missing")
    return report


def check_lengths(
    tables: Tables, max_lengths: Mapping[str, Mapping[str, int]], enforce: bool = False
) -> DataFrame:
    """Count the strings that exceed their column's maximum length in characters."""

    def build_metrics(column: str, length_limit: int) -> dict[str, str]:
        return {
            "column_name": text_literal(column),
            "width": str(length_limit),
            "max_length": f"max(length({quoted(column)}))",
            "violations": f"count_if(length({quoted(column)}) > {length_limit})",
        }

    report = union_by_name(
        _build_report(
            name, df, (build_metrics(*rule) for rule in max_lengths[name].items())
        )
        for name, df in tables.items()
    )
    if enforce:
        fail_if_any(report, "violations > 0", "texts are too long")
    return report


def check_types(raw_df: DataFrame, enforce: bool = False) -> DataFrame:
    """Count valid, missing, non-numeric and non-integer values per numeric column of raw flights.

    With ``enforce``, only a non-numeric date part fails the check; other invalid values become
    null on load.
    """
    valid, missing, not_numeric, not_integer = range(4)
    numeric_cols = [name for name, dtype in FLIGHT_SCHEMA.items() if dtype != "string"]

    def build_status_sql(name: str) -> str:
        return (
            f"CASE WHEN {is_missing(name)} THEN {missing} "
            f"WHEN {as_type(name, FLIGHT_SCHEMA[name])} IS NOT NULL THEN {valid} "
            f"WHEN {is_number(name)} THEN {not_integer} ELSE {not_numeric} END"
        )

    def build_metrics(name: str) -> dict[str, str]:
        return {
            "column_name": text_literal(name),
            "valid_cells": f"count_if({name} = {valid})",
            "missing_cells": f"count_if({name} = {missing})",
            "not_numeric": f"count_if({name} = {not_numeric})",
            "not_integer": f"count_if({name} = {not_integer})",
            "first_bad_record_id": f"min(if({name} >= {not_numeric}, record_id, NULL))",
        }

    statuses = {"record_id": "record_id"} | {
        name: build_status_sql(name) for name in numeric_cols
    }
    report = select_wide(raw_df, statuses).selectExpr(
        inline_rows(map(build_metrics, numeric_cols))
    )
    if enforce:
        is_invalid_date = f"column_name IN {DATE_PARTS} AND not_numeric > 0"
        fail_if_any(report, is_invalid_date, "date parts are not numeric")
    return report


def check_primary_keys(
    tables: Tables, keys: Mapping[str, str], enforce: bool = False
) -> DataFrame:
    """Check that each table's primary key is non-null and unique.

    ``surplus_rows`` counts the rows beyond the first for each duplicate key. ``conflicting_keys``
    counts the duplicate keys whose rows differ, which dropping exact duplicates would not fix.
    """
    count_cols = (
        "row_count",
        "null_keys",
        "repeated_keys",
        "surplus_rows",
        "conflicting_keys",
    )

    def compute_key_metrics(name: str, df: DataFrame) -> DataFrame:
        key = quoted(keys[name])
        labels = alias_exprs(
            table_name=text_literal(name), key_column=text_literal(keys[name])
        )
        totals = alias_exprs(row_count="count(*)", null_keys=f"count_if({key} IS NULL)")
        dup_metrics = alias_exprs(
            repeated_keys="1L",
            surplus_rows="copies - 1",
            conflicting_keys="bigint(versions > 1)",
        )
        dup_df = find_duplicate_keys(df.filter(f"{key} IS NOT NULL"), [keys[name]])
        return union_by_name(
            [df.select(*labels, *totals), dup_df.select(*labels, *dup_metrics)]
        )

    report = (
        union_by_name(compute_key_metrics(name, df) for name, df in tables.items())
        .groupBy("table_name", "key_column")
        .agg(*alias_exprs(**{name: f"coalesce(sum({name}), 0)" for name in count_cols}))
        .selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passed")
    )
    if enforce:
        fail_if_any(report, "NOT passed", "primary keys are null or repeated")
    return report


def check_foreign_keys(
    flight_tables: Tables, lookups: Tables, enforce: bool = False
) -> DataFrame:
    """Report airline and airport codes in flights that are missing from ``lookups``; ignore nulls.

    Flights are pre-aggregated by code combination, so only the counts are joined to the lookups.
    """
    unpivot_sql = inline_rows(
        {
            "column_name": text_literal(column),
            "list_name": text_literal(name),
            "code": column,
        }
        for column, name in FLIGHTS.lookups.items()
    )
    used_codes = union_by_name(
        df.groupBy(*FLIGHTS.lookups)
        .agg(*alias_exprs(flights="count(*)", first_id="min(record_id)"))
        .selectExpr(
            f"{text_literal(name)} AS table_name", unpivot_sql, "flights", "first_id"
        )
        for name, df in flight_tables.items()
    ).filter("code IS NOT NULL")
    known_codes = union_by_name(
        df.selectExpr(f"{text_literal(name)} AS list_name", "iata_code")
        for name, df in lookups.items()
    )
    report = (
        lookup_join(
            used_codes,
            known_codes,
            {"list_name": "list_name", "code": "iata_code"},
            "left_anti",
        )
        .groupBy("table_name", "column_name", "code")
        .agg(*alias_exprs(violations="sum(flights)", first_record_id="min(first_id)"))
    )
    if enforce:
        fail_if_any(report, "violations > 0", "flights use unknown codes")
    return report


def _build_report(
    name: str, df: DataFrame, metrics: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Build one report row per mapping of named aggregates, using a single aggregation."""
    return df.selectExpr(
        inline_rows({"table_name": text_literal(name), **row} for row in metrics)
    )
