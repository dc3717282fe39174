"""Upserts on plain Parquet, merging each batch into a table exactly once.

Merges are copy-on-write and never modify a file that the table references. Each partition rotates
through a fixed number of version folders. A merge writes the next version of each affected
partition, then commits by adding a log entry with the batch ID and every partition's version. This
bounds storage to a fixed multiple of the table size and lets in-flight reads survive a few merges.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, expr, lit

from aerolake.sources.lake import TableDefinition, Table
from aerolake.sources.storage import escape_glob_path, parquet_writer

RETAINED_VERSIONS = 4

_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the integer expression that derives it from the table's keys."""

    column: str
    expression: str


class MergedTable:
    """A table maintained incrementally by merging each new batch into its existing rows.

    Columns that start with an underscore are stored for the next merge, but hidden from readers.

    Args:
        merge_fn: takes the union of the existing and incoming rows and returns the rows to keep,
            with the same schema.
        partitioning: optional partitioning for large tables; a batch then rewrites only the
            affected partitions, each in a single task.
    """

    def __init__(
        self,
        table: Table,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitioning: Partitioning | None = None,
    ) -> None:
        self.table = table
        self._combine = merge_fn
        self._partitioning = partitioning
        self._versions = f"{table.folder}/_versions"
        self._log = f"{table.folder}/_merges"
        log_entries = [
            entry for entry in table.storage.entries(self._log) if entry.size
        ]
        self._batches = {unquote(entry.name.split("-", 1)[1]) for entry in log_entries}
        self._newest: dict[str, int] = {}
        if log_entries:
            self._newest = json.loads(table.storage.first_line(log_entries[-1].path))

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has already been merged."""
        return batch_id in self._batches

    def merge(self, changes: DataFrame, batch_id: str) -> bool:
        """Idempotently merge a batch and return whether it was new.

        The merge is atomic: readers never see a partial batch.
        """
        is_new = not self.holds(batch_id)
        if is_new:
            if self._partitioning:
                affected_partitions = self._write_touched_partitions(
                    changes, self._partitioning
                )
            else:
                affected_partitions = [_DEFAULT_PARTITION]
                folder = self._folder(
                    _DEFAULT_PARTITION, self._next_version(_DEFAULT_PARTITION)
                )
                parquet_writer(self._combined(changes, affected_partitions)).save(
                    folder
                )
            latest_versions = self._newest | {
                name: self._next_version(name) for name in affected_partitions
            }
            commit_path = (
                f"{self._log}/{len(self._batches):09d}-{quote(batch_id, safe='')}"
            )
            self.table.storage.write_text(commit_path, json.dumps(latest_versions))
            self._newest = latest_versions
            self._batches.add(batch_id)
        self.table.register(self._definition(changes))
        return is_new

    def _write_touched_partitions(
        self, changes: DataFrame, partitioning: Partitioning
    ) -> list[str]:
        column = partitioning.column
        partition_expr = expr(partitioning.expression)
        changes.persist()
        try:
            values = [
                value
                for (value,) in changes.select(partition_expr).distinct().collect()
            ]
            affected_partitions = [f"{column}={value}" for value in values]
            if values:
                pairs = zip(
                    values, map(self._next_version, affected_partitions), strict=True
                )
                version_expr = create_map(*(lit(x) for pair in pairs for x in pair))[
                    partition_expr
                ]
                merged_df = self._combined(changes, affected_partitions)
                merged_df = merged_df.withColumns(
                    {"version": version_expr, column: partition_expr}
                )
                writer = parquet_writer(merged_df.repartition(len(values), column))
                writer = writer.option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("version", column).save(self._versions)
            return affected_partitions
        finally:
            changes.unpersist()

    def _combined(self, changes: DataFrame, partitions: list[str]) -> DataFrame:
        current_folders = self._current_folders()
        if folders := [
            escape_glob_path(current_folders[name])
            for name in partitions
            if name in current_folders
        ]:
            existing_df = changes.sparkSession.read.schema(changes.schema).parquet(
                *folders
            )
            changes = existing_df.unionByName(changes)
        return self._combine(changes)

    def _next_version(self, partition: str) -> int:
        return (self._newest.get(partition, -1) + 1) % RETAINED_VERSIONS

    def _folder(self, partition: str, version: int) -> str:
        return f"{self._versions}/version={version}/{partition}"

    def _current_folders(self) -> dict[str, str]:
        return {
            name: self._folder(name, version) for name, version in self._newest.items()
        }

    def _definition(self, df: DataFrame) -> TableDefinition:
        public_schema = {
            name: dtype for name, dtype in df.dtypes if not name.startswith("_")
        }
        if not self._partitioning:
            return TableDefinition(
                public_schema, location=self._current_folders()[_DEFAULT_PARTITION]
            )
        column = self._partitioning.column
        return TableDefinition(
            public_schema | {column: "int"}, column, partitions=self._current_folders()
        )
