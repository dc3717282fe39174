"""Quoting and aliasing helpers for Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aerolake.schemas import Schema


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Return a full-precision double literal; a bare ``0.1`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def array_literal(values: Iterable[str | int | float]) -> str:
    """Return a SQL array literal for a small number of values."""
    elements = (
        text_literal(value) if isinstance(value, str) else repr(value)
        for value in values
    )
    return f"array({', '.join(elements)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``, or return ``false`` if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def select_wide(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select dozens of expensive expressions, each aliased to its key.

    Spark's codegen would emit one method, too large to JIT-compile, that runs at a third of the
    speed. A lambda anywhere in the projection makes it emit small methods instead. Every tenth
    expression is wrapped in an identity lambda, because a single one could be pruned.
    """
    expressions = {
        name: sql if index % 10 else f"transform(array({sql}), x -> x)[0]"
        for index, (name, sql) in enumerate(expressions.items())
    }
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    )


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that expands each row into the given rows of named expressions."""
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in row.items())
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())
