"""Exact deduplication against a persistent index of previously seen texts."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from aerolake.functions.sql import alias_exprs, text_literal
from aerolake.llm.frames import temp_column_name
from aerolake.session import settings
from aerolake.sources.scratch import Workspace, materialize
from aerolake.sources.storage import Storage

DIGEST = (
    r"unhex(sha2(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]+', ' '), 256))"
)
"""SQL for the deduplication key: the text's SHA-256, with whitespace runs collapsed to a space."""

_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class DigestIndex:
    """A Parquet table of ``digest`` and ``keep_id``, bucketed and sorted by digest.

    Each load shuffles only its own digests, pre-aggregated to one row each, and joins them to
    the buckets without shuffling the index. Concurrent loads are not supported.

    Args:
        path: the index directory. A later session needs only this path to reopen the index.
        buckets: the bucket count for a new index; defaults to the number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        storage = Storage(spark, path)
        self.spark = spark
        self.path = storage.absolute(path)
        metadata_path = f"{self.path}/_buckets"
        if not storage.exists(metadata_path):
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            storage.write_text(metadata_path, str(num_buckets))
        self.buckets = int(storage.first_line(metadata_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as a catalog table so Spark can use its bucketing."""
        table_name = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {text_literal(self.path)}"
        )
        try:
            with settings(self.spark, _BUCKETED_SCAN_CONF):
                yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def merge_join(self, digests: DataFrame, table: str, how: str) -> DataFrame:
        """Repartition ``digests`` to match the registered index's buckets and sort-merge join."""
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.spark.table(table).hint("merge"), "digest", how)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append unseen texts to the index and flag whether each row is kept.

        A text's canonical id is its smallest ``doc_id`` in the first load that contains it. Loads
        are idempotent: a rerun, even after a partial failure, returns the same result and adds no
        duplicate entries.

        Null text is treated as empty text. Duplicate rows are each counted and get the same
        result. A row with a null id is kept only if all rows with its text have null ids.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size`` (the text's row count in this load),
            ``kept`` and ``text_sha256``. Other input columns are dropped.
        """
        hashed = materialize(
            docs.selectExpr("doc_id", f"{DIGEST} AS digest"), "digests"
        )
        with Workspace(self.spark, "exact-dedup") as workspace, self.table() as table:
            agg_exprs = alias_exprs(
                first_id="bigint(min(doc_id))", group_size="count(*)"
            )
            groups = workspace.store(hashed.groupBy("digest").agg(*agg_exprs))
            new_digests = self.merge_join(groups, table, "left_anti")
            new_digests.select("digest", "first_id").write.insertInto(table)
            self.spark.catalog.refreshTable(table)
            canonical_ids = materialize(
                self.merge_join(groups, table, "inner"), "keepers"
            )
        return hashed.join(canonical_ids, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy with one file per bucket, so joins can skip sorting the index.

        Every load adds a file to each bucket, so compact periodically, or to add more buckets.
        """
        if Storage(self.spark, path).entries(path):
            raise FileExistsError(f"{path} is not empty")
        new_index = DigestIndex(self.spark, path, buckets or self.buckets)
        with self.table() as source, new_index.table() as target:
            self.spark.table(source).repartition(
                new_index.buckets, "digest"
            ).write.insertInto(target)
        return new_index


def deduplicate_against_index(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the deduplicated rows with all their columns.

    If several rows have the same id and text, only one is returned.
    """
    join_key = temp_column_name()
    canonical_keys = (
        index.add(docs)
        .filter("kept")
        .selectExpr("struct(doc_id, unhex(text_sha256) AS digest)")
    )
    keyed_docs = docs.withColumn(join_key, expr(f"struct(doc_id, {DIGEST} AS digest)"))
    return (
        keyed_docs.join(canonical_keys.toDF(join_key), join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )
