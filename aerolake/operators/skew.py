"""Detect skewed grouping keys before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

SAMPLE_FRACTION = 0.01


def has_skewed_key(df: DataFrame, keys: Sequence[str], threshold: int = 5000) -> bool:
    """Estimate from a sample whether any group has more than ``threshold`` rows.

    Use this estimate only to choose between plans that produce the same result.
    """
    sample_counts_df = (
        df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    return sample_counts_df.filter(f"count > {threshold * SAMPLE_FRACTION}").count() > 0
