"""DataFrame helpers shared by several operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from aerolake.functions.sql import alias_exprs

_DRAW_RESOLUTION = 1 << 53
_OVERSAMPLE_ROWS = 64


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def aggregate_for_skew_join(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to data with a skewed key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The key is therefore returned as an aggregate, which forces Spark to reshuffle this small side.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *alias_exprs(**aggregates)).drop("_group")


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash, or all if the input is no larger.

    Rows are prefiltered before sorting, so the work in the sorting task is bounded as well.
    """
    sample_key = uniform_draw(*df.columns)
    candidates = df.filter(
        sample_key < (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    )
    return candidates.distinct().orderBy(sample_key).limit(max_rows)
