"""Assertions that fail a job on data-quality violations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from aerolake.errors import DataQualityError

MAX_ERROR_EXAMPLES = 10


def fail_if_any(report: DataFrame, condition: str, message: str) -> None:
    """Raise if any row of ``report`` matches ``condition``, including example rows in the error."""
    if violations := report.filter(condition).limit(MAX_ERROR_EXAMPLES).collect():
        raise DataQualityError(
            "\n  ".join([f"{message}:", *(str(row.asDict()) for row in violations)])
        )


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise if any required column is missing; extra columns are allowed."""
    if missing_columns := [column for column in columns if column not in df.columns]:
        raise DataQualityError(f"{table_name} lacks the columns {missing_columns}")


def require_rows(df: DataFrame, table_name: str) -> None:
    """Raise if the table is empty."""
    if df.isEmpty():
        raise DataQualityError(f"{table_name} has no rows")
