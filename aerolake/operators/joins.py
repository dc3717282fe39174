"""Joins between fact and lookup tables that tolerate skewed join keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aerolake.functions.sql import quoted

BROADCAST_LIMIT_SETTING = "spark.aerolake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024

NUM_SALT_BUCKETS = 32
"""Number of tasks a key's fact rows are spread over when the lookup is too large to broadcast.

Adaptive query execution further splits any partition that is still skewed.
"""

MAX_REPLICATED_BYTES = 32 << 30
"""Size limit for the replicated lookup. The salt count is reduced to fit, to a minimum of one."""


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate (file size for file sources) allows a broadcast.

    A table of unknown size is treated as too large.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return _estimate_size_bytes(df) <= int(limit)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Equi-join facts to a lookup, keeping the fact columns and the lookup's non-key columns.

    A small lookup is broadcast to avoid shuffling the facts. A large one is replicated once per
    salt and shuffled, so that the fact rows of a hot key are spread over many tasks.

    Args:
        on: mapping from each join key in the facts to the corresponding lookup column.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: whether to use null-safe equality.
        no_larger_than: a table whose size is an upper bound on the lookup's, for a derived lookup
            that has no useful size estimate of its own.
    """
    key_aliases = {
        lookup_key: f"_key_{index}" for index, lookup_key in enumerate(on.values())
    }
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"{quoted(fact_key)} {equality_op} {key_aliases[lookup_key]}"
        for fact_key, lookup_key in on.items()
    ]
    can_broadcast = is_broadcastable(
        lookup_df if no_larger_than is None else no_larger_than
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if can_broadcast:
        lookup_df = broadcast(lookup_df)
    else:
        lookup_bytes = _estimate_size_bytes(lookup_df) if no_larger_than is None else 0
        num_salts = max(
            min(NUM_SALT_BUCKETS, MAX_REPLICATED_BYTES // max(lookup_bytes, 1)), 1
        )
        fact_df = fact_df.withColumn(
            "_salt", expr(f"spark_partition_id() % {num_salts}")
        )
        lookup_df = lookup_df.withColumn(
            "_copy", expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        conditions.append("_salt = _copy")
    joined_df = fact_df.join(lookup_df, expr(" AND ".join(conditions)), how)
    return joined_df.drop(*key_aliases.values(), "_salt", "_copy")


def with_is_listed(
    fact_df: DataFrame, column: str, codes_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``column`` is an ``iata_code`` in ``codes_df``, without fan-out."""
    distinct_codes_df = codes_df.selectExpr(
        "iata_code", f"true AS {flag_col}"
    ).distinct()
    joined_df = lookup_join(
        fact_df, distinct_codes_df, {column: "iata_code"}, no_larger_than=codes_df
    )
    return joined_df.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))
