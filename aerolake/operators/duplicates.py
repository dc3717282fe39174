"""Duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerolake.functions.sql import alias_exprs, quoted
from aerolake.operators.joins import is_broadcastable, lookup_join
from aerolake.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Return one row per key that occurs more than once, using null-safe equality throughout.

    ``copies`` is the key's row count and ``versions`` its distinct row count. The ``row_id`` column
    is ignored when comparing rows; its min and max are returned as ``first_<id>`` and ``last_<id>``.
    """
    content_cols = [name for name in df.columns if name != row_id]
    version_aggs = {"copies": "count(*)"}
    key_aggs = {"copies": "sum(copies)", "versions": "count(*)"}
    if row_id:
        first_col = f"first_{row_id}"
        last_col = f"last_{row_id}"
        version_aggs |= {first_col: f"min({row_id})", last_col: f"max({row_id})"}
        key_aggs |= {first_col: f"min({first_col})", last_col: f"max({last_col})"}
    return (
        _filter_duplicate_candidates(df, keys)
        .groupBy(*content_cols)
        .agg(*alias_exprs(**version_aggs))
        .groupBy(*keys)
        .agg(*alias_exprs(**key_aggs))
        .filter("copies > 1")
    )


def _filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a provably unique key, shuffling a few bytes per row instead of full rows.

    False positives from collisions are removed later by the exact aggregation.
    """
    if is_broadcastable(df):
        return df
    key_sql = ", ".join(map(quoted, keys))
    if [dict(df.dtypes)[name] for name in keys] == ["bigint"]:
        # Sequential ids are dense, so one bitmask covers dozens of rows.
        distinct_count = f"bit_count(bit_or(shiftleft(1L, int({key_sql} & 63))))"
        df = _prefilter_by_bucket(
            df, f"shiftright({key_sql}, 6)", f"count(*) > {distinct_count}"
        )
    return _prefilter_by_bucket(df, f"xxhash64({key_sql})", "count(*) > 1")


def _prefilter_by_bucket(df: DataFrame, bucket_expr: str, condition: str) -> DataFrame:
    """Keep rows whose bucket satisfies an aggregate condition.

    If the matching buckets are too many to broadcast, return all rows: the join would shuffle full
    rows, which is the cost this prefilter is meant to avoid.
    """
    bucketed_df = df.withColumn("_bucket", expr(bucket_expr))
    bucket_flags_df = bucketed_df.groupBy("_bucket").agg(*alias_exprs(wanted=condition))
    matching_buckets_df = materialize(
        bucket_flags_df.filter("wanted").drop("wanted"), "repeated-keys"
    )
    if not is_broadcastable(matching_buckets_df):
        return df
    return lookup_join(
        bucketed_df, matching_buckets_df, {"_bucket": "_bucket"}, "left_semi"
    ).drop("_bucket")
