"""Validate delivered CSV files before any of them is loaded.

Every non-empty line counts as a record, so a whitespace-only line is a record with null keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from aerolake.functions.cells import is_missing, is_number, split_record
from aerolake.functions.sql import any_of, array_literal, alias_exprs, text_literal
from aerolake.operators.stacking import union_by_name
from aerolake.quality.enforcement import fail_if_any
from aerolake.schemas import (
    DATE_PARTS,
    FILE_HEADERS,
    FLIGHTS,
    SOURCE_TABLES,
    SourceTable,
)
from aerolake.sources.csv_files import (
    FOLDER,
    Delivery,
    count_blank_lines,
    files_of,
    read_cells,
)
from aerolake.sources.tables import create_local_df

_PRESENCE_RULES = {
    "missing_file": "size_bytes IS NULL",
    "empty_file": "size_bytes = 0",
    "no_rows": "records = 0",
}
_CONTENT_RULES = {
    "repeated_column": "repeats_column",
    "missing_column": "lacks_column",
    "null_key": "null_keys > 0",
    # One non-numeric date part fails a flights file. A lookup fails only if all codes are numeric.
    "bad_type": f"mistyped = records OR (file_name = '{FLIGHTS.file_name}' AND mistyped > 0)",
}


def check_sources(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    enforce: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Check that each delivery's expected files exist and have records, and report their sizes."""
    count_dfs = [
        read_cells(spark, files_of(deliveries, table), [], multiline)
        .groupBy(*_file_key_columns(table))
        .agg(*alias_exprs(records="count(*)"))
        for table in SOURCE_TABLES
    ]
    count_dfs += [] if multiline else _count_blank_records(spark, deliveries)
    report = _join_listing_with_counts(spark, deliveries, count_dfs).selectExpr(
        "folder",
        "file_name",
        _build_status_sql(_PRESENCE_RULES),
        "size_bytes",
        "records",
    )
    if enforce:
        fail_if_any(report, "status != 'ok'", "source files are missing or empty")
    return report


def check_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    enforce: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Report the first Bronze rule violated, or ``ok``, for each delivery and expected file.

    For record-level rules, ``bad_records`` counts the violating records. The report also includes
    the columns of :func:`check_sources`. Only the key columns of each record are parsed.
    """
    count_dfs = [
        read_cells(spark, files_of(deliveries, table), table.keys, multiline)
        .groupBy(*_file_key_columns(table))
        .agg(
            *alias_exprs(
                records="count(*)",
                null_keys=f"count_if({any_of(map(is_missing, table.keys))})",
                mistyped=f"count_if({_type_mismatch_sql(table)})",
            )
        )
        for table in SOURCE_TABLES
    ]
    count_dfs += [] if multiline else _count_blank_records(spark, deliveries)
    bad_records_sql = (
        "CASE status WHEN 'null_key' THEN null_keys WHEN 'bad_type' THEN mistyped END"
    )
    report = (
        _join_listing_with_counts(spark, deliveries, count_dfs)
        .selectExpr("*", _build_status_sql(_PRESENCE_RULES | _CONTENT_RULES))
        .selectExpr(
            "folder",
            "file_name",
            "status",
            f"coalesce({bad_records_sql}, 0) AS bad_records",
            "size_bytes",
            "records",
        )
    )
    if enforce:
        fail_if_any(report, "status != 'ok'", "source files break the Bronze rules")
    return report


def get_file_statuses(
    spark: SparkSession,
    delivery: Delivery,
    metrics_by_file: Mapping[str, Mapping[str, int]],
) -> DataFrame:
    """Return each file's ``status`` and ``size_bytes`` for a job that has already read the files.

    Args:
        metrics_by_file: the ``records``, ``null_keys`` and ``mistyped`` counts, keyed by file name.
    """
    rows = (
        {"folder": delivery.folder, "file_name": name, **metrics_by_file[name]}
        for name in metrics_by_file
    )
    metrics_schema = dict.fromkeys(("records", "null_keys", "mistyped"), "bigint")
    metrics_df = create_local_df(
        spark, rows, {"folder": "string", "file_name": "string", **metrics_schema}
    )
    status_sql = _build_status_sql(_PRESENCE_RULES | _CONTENT_RULES)
    return _join_listing_with_counts(spark, [delivery], [metrics_df]).selectExpr(
        "file_name", status_sql, "size_bytes"
    )


def read_header_lines(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Return each delivered file's header line in the format that :func:`check_columns` expects."""
    rows = (
        {
            "folder": file.folder,
            "file_name": name,
            "header_line": file.parts[0].header_line,
        }
        for delivery in deliveries
        for name, file in delivery.files.items()
        if file.parts
    )
    return create_local_df(spark, rows, FILE_HEADERS)


def check_columns(headers: DataFrame, enforce: bool = False) -> DataFrame:
    """Validate headers, returning one row per file and column that is present or required.

    ``status`` is ``missing``, ``repeated``, ``required`` or ``extra``; extra columns are allowed.
    """
    when_clauses = " ".join(
        f"WHEN {text_literal(table.file_name)} THEN {array_literal(table.required)}"
        for table in SOURCE_TABLES
    )
    column_names_sql = (
        f"transform({split_record('header_line')}, name -> lower(trim(name)))"
    )
    status_sql = (
        "CASE WHEN NOT array_contains(names, column_name) THEN 'missing' "
        "WHEN size(names) - size(array_remove(names, column_name)) > 1 THEN 'repeated' "
        "WHEN array_contains(required, column_name) THEN 'required' ELSE 'extra' END"
    )
    report = (
        headers.select(
            "*",
            *alias_exprs(
                names=column_names_sql, required=f"CASE file_name {when_clauses} END"
            ),
        )
        .selectExpr("*", "explode(array_union(names, required)) AS column_name")
        .selectExpr(
            "folder",
            "file_name",
            "column_name",
            "int(nullif(array_position(names, column_name), 0)) AS position",
            f"{status_sql} AS status",
        )
    )
    if enforce:
        fail_if_any(report, "status IN ('missing', 'repeated')", "headers are faulty")
    return report


def _count_blank_records(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> list[DataFrame]:
    metric_exprs = alias_exprs(records="blank_lines", null_keys="blank_lines")
    return [
        count_blank_lines(spark, files).select(
            "folder",
            *alias_exprs(file_name=text_literal(table.file_name)),
            *metric_exprs,
        )
        for table in SOURCE_TABLES
        if (files := [file for file in files_of(deliveries, table) if file.parts])
    ]


def _file_key_columns(table: SourceTable) -> list[Column]:
    return alias_exprs(folder=FOLDER, file_name=text_literal(table.file_name))


def _type_mismatch_sql(table: SourceTable) -> str:
    if table is FLIGHTS:
        return any_of(f"NOT {is_number(part)}" for part in DATE_PARTS)
    return is_number("iata_code")


def _build_status_sql(rules: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'" for status, condition in rules.items()
    )
    return f"CASE {when_clauses} ELSE 'ok' END AS status"


def _join_listing_with_counts(
    spark: SparkSession, deliveries: Sequence[Delivery], count_dfs: list[DataFrame]
) -> DataFrame:
    """Combine file listing metadata and record counts into one row per expected file."""
    listing_rows = []
    for delivery in deliveries:
        for table in SOURCE_TABLES:
            file_stats = {"folder": delivery.folder, "file_name": table.file_name}
            if file := delivery.files.get(table.file_name):
                file_stats |= {
                    "size_bytes": file.size_bytes,
                    "repeats_column": file.repeats_a_column(),
                    "lacks_column": file.lacks(table.required),
                    "records": 0,
                }
            listing_rows.append(file_stats)
    schema = {
        "folder": "string",
        "file_name": "string",
        "size_bytes": "bigint",
        "repeats_column": "boolean",
        "lacks_column": "boolean",
        "records": "bigint",
    }
    file_stats = union_by_name(
        [create_local_df(spark, listing_rows, schema), *count_dfs]
    )
    agg_by_dtype = {"bigint": "sum", "boolean": "max"}
    agg_exprs = {
        name: f"{agg_by_dtype[dtype]}({name})"
        for name, dtype in file_stats.dtypes
        if dtype in agg_by_dtype
    }
    return file_stats.groupBy("folder", "file_name").agg(*alias_exprs(**agg_exprs))
