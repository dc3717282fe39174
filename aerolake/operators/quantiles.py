"""Exact summary statistics for columns of any size."""

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerolake.functions.sql import (
    any_of,
    double_literal,
    inline_rows,
    alias_exprs,
    quoted,
)
from aerolake.operators.ordering import with_running_total
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_DESCRIBE_SCHEMA = {
    "column_name": "string",
    "n_values": "bigint",
    **dict.fromkeys(("mean", "std", "min", *QUARTILES, "max"), "double"),
}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact interpolated quartiles.

    Spark's exact ``percentile`` collects a column's distinct values in one task. This instead scans
    the input once to build a frequency table, which stays distributed.
    """
    counts_df = materialize(_value_counts(df, columns), "value-counts")
    column_stats = {
        row.position: row.asDict()
        for row in counts_df.groupBy("position")
        .agg(
            *alias_exprs(
                n_values="sum(times)",
                distinct_values="count(*)",
                mean="sum(value * times) / sum(times)",
                min="min(value)",
                max="max(value)",
            )
        )
        .collect()
    }
    if column_stats:
        _add_stddevs(counts_df, column_stats)
        _add_quartiles(counts_df, column_stats)
    result = (
        {"column_name": name, **column_stats.get(position, {"n_values": 0})}
        for position, name in enumerate(columns)
    )
    return create_local_df(df.sparkSession, result, _DESCRIBE_SCHEMA)


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivot_expr = inline_rows(
        {"position": str(position), "value": f"double({quoted(name)})"}
        for position, name in enumerate(columns)
    )
    return (
        df.selectExpr(unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(*alias_exprs(times="count(*)"))
    )


def _add_stddevs(counts_df: DataFrame, column_stats: dict[int, dict]) -> None:
    means = ", ".join(
        f"{key}, {double_literal(stats['mean'])}" for key, stats in column_stats.items()
    )
    sum_squares = alias_exprs(
        squares=f"sum(times * pow(value - map({means})[position], 2))"
    )
    for position, total in counts_df.groupBy("position").agg(*sum_squares).collect():
        n = column_stats[position]["n_values"]
        column_stats[position]["std"] = math.sqrt(total / (n - 1)) if n > 1 else None


def _add_quartiles(counts_df: DataFrame, column_stats: dict[int, dict]) -> None:
    """Add quartiles to ``column_stats`` using one running count over all columns' sorted values."""
    rank_bounds, offset = {}, 0
    for position in sorted(column_stats):
        n = column_stats[position]["n_values"]
        for name, quantile in QUARTILES.items():
            rank = quantile * (n - 1)
            lower, upper = offset + math.floor(rank), offset + math.ceil(rank)
            rank_bounds[position, name] = (lower, upper, rank % 1)
        offset += n

    num_distinct = sum(stats["distinct_values"] for stats in column_stats.values())
    ranks = {
        rank for lower, upper, _ in rank_bounds.values() for rank in (lower, upper)
    }
    cumulative_counts = sorted(
        with_running_total(
            counts_df, ["position", "value"], "times", "upto", num_distinct
        )
        .filter(any_of(f"{rank} BETWEEN upto - times AND upto - 1" for rank in ranks))
        .select("upto", "value")
        .collect()
    )

    def get_value_at(rank: int) -> float:
        return cumulative_counts[
            bisect_right(cumulative_counts, rank, key=lambda row: row.upto)
        ].value

    for (position, name), (lower, upper, fraction) in rank_bounds.items():
        column_stats[position][name] = get_value_at(lower) + fraction * (
            get_value_at(upper) - get_value_at(lower)
        )
