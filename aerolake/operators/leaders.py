"""Select the rows with the maximum value in each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import lookup_join


def get_max_rows_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows with the maximum ``value_col`` in each group, including ties.

    A ``rank`` window would send all of a group's ties to one task. Joining to the group maxima
    instead spreads a large group across tasks. Nothing is materialized, so streaming jobs can
    call this.
    """
    max_df = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    join_keys = {name: name for name in (*keys, value_col)}
    return lookup_join(
        df, max_df, join_keys, "left_semi", match_nulls=True, no_larger_than=df
    )
