"""The data lake: Parquet tables in three layers, registered in the Spark catalog.

The files are the source of truth; the catalog only references them. All tables are external, so
re-registering one never deletes data. Each table's definition is stored alongside its files, so a
session with an empty catalog discovers it on first use. Tables support only one writer at a time.

An overwrite writes to whichever of the table's two load folders is inactive, then points the
definition at it. Until that switch, or if the write fails, readers see the previous data.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.sql import schema_to_ddl, quoted, text_literal
from aerolake.operators.stacking import union_by_name
from aerolake.schemas import Schema
from aerolake.session import run_concurrently
from aerolake.sources.scratch import scratch_path
from aerolake.sources.storage import (
    FileEntry,
    Storage,
    escape_glob_path,
    parquet_writer,
)

LAYERS = ("bronze", "silver", "gold")

ROW_POSITION_EXPR = "shiftright(xxhash64(_metadata.file_path), 1) + _metadata.row_index"
"""SQL for a stored row's surrogate ``record_id``: stable, and increasing within each file."""

_LOAD_FOLDERS = ("load-a", "load-b")

# A stream re-registers its table after each batch; readers in other threads block until it is done.
_table_locks: dict[str, threading.RLock] = {}


@dataclass(frozen=True)
class TableDefinition:
    """The metadata needed to register a table in the catalog.

    Attributes:
        location: the data path, if different from the table's own folder.
        partitions: the path of each ``column=value`` partition, if not all are under the location.
        load: the active load subfolder, or None if the table has never been overwritten.
        undelivered: columns that are entirely null because they were missing from the source.
    """

    schema: dict[str, str]
    partition_by: str | None = None
    location: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    load: str | None = None
    undelivered: list[str] = field(default_factory=list)


class Table:
    """A handle to a lake table, which may not exist yet."""

    def __init__(self, lake: "Lake", layer: str, name: str) -> None:
        self.spark = lake.spark
        self.storage = lake.storage
        self.name = f"{lake.prefix}_{layer}.{name}"
        self.path = f"{lake.root}/{layer}/{name}"
        self._database = quoted(f"{lake.prefix}_{layer}")
        self._database_path = f"{lake.root}/{layer}"
        self._sql_name = f"{self._database}.{quoted(name)}"
        self._definition_path = f"{self.path}/_definition.json"
        self._lock = _table_locks.setdefault(self.name, threading.RLock())

    @property
    def folder(self) -> str:
        """The active folder for data and progress metadata. An overwrite starts a fresh one."""
        return self._folder_of(self._stored_definition() or TableDefinition({}))

    @property
    def undelivered(self) -> list[str]:
        """The columns missing from every source file."""
        return (self._stored_definition() or TableDefinition({})).undelivered

    def exists(self) -> bool:
        """Return whether the table exists, registering it if its catalog entry is absent or stale."""
        with self._lock:
            fingerprint = self._own_stamp()
            definition_json = self._stored_text()
            if definition_json and fingerprint != self._stamp(definition_json):
                self._enter_in_catalog(definition_json)
            return bool(definition_json)

    def read(self) -> DataFrame:
        """Refresh the table and read its current data through the catalog."""
        with self._lock:
            if not self.exists():
                raise FileNotFoundError(
                    f"{self.name} has not been built: nothing at {self.path}"
                )
            self.spark.catalog.refreshTable(self._sql_name)
            return self.spark.table(self._sql_name)

    def attach(self, path: str) -> None:
        """Register Parquet data outside the lake for reading, without copying it."""
        schema = dict(self.spark.read.parquet(escape_glob_path(path)).dtypes)
        self.register(
            TableDefinition(schema, location=Storage(self.spark, path).absolute(path))
        )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        batches: Collection[str] = (),
    ) -> None:
        """Overwrite the whole table. ``batches`` lists the batch IDs already included in ``df``."""
        definition = TableDefinition(
            dict(df.dtypes), partition_by, load=self._spare_load()
        )
        folder = self._folder_of(definition)
        writer = parquet_writer(df)
        writer.save(folder, partitionBy=partition_by)
        for batch_id in batches:
            self.storage.mark_committed(
                f"{folder}/_batches/{_format_batch_label(batch_id)}"
            )
        self._publish(definition)

    def take_over(
        self, staging_path: str, schema: Schema, missing_columns: Collection[str] = ()
    ) -> None:
        """Overwrite the whole table with the Parquet files this run wrote to ``staging_path``.

        The files are moved if they are on the lake's file system, and copied otherwise.
        """
        definition = TableDefinition(
            dict(schema), load=self._spare_load(), undelivered=[*missing_columns]
        )
        folder = self._folder_of(definition)
        can_move = self.storage.holds(staging_path)

        def move_file(file: FileEntry) -> None:
            self.storage.move(file.path, f"{folder}/{file.name}")

        staged_df = self.spark.read.schema(schema_to_ddl(schema)).parquet(
            escape_glob_path(staging_path)
        )
        parquet_writer(staged_df.limit(0) if can_move else staged_df).save(folder)
        run_concurrently(
            self.spark,
            move_file,
            self.storage.entries(staging_path) if can_move else [],
        )
        self._publish(definition)

    def replace_partitions(
        self, df: DataFrame, column: str, missing_columns: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions whose ``column`` values appear in ``df``."""
        stored = self._stored_definition()
        if stored and (stored.location or "").startswith(f"{self.path}/"):
            # Merges use their own versioned layout, so the whole table has to be rewritten.
            existing_df = self.read()
            new_partitions = df.select(column)
            unchanged_df = existing_df.join(
                new_partitions,
                existing_df[column].eqNullSafe(new_partitions[column]),
                "left_anti",
            )
            self.overwrite(union_by_name([df, unchanged_df]), column)
            return
        definition = self._widened(df, column)
        still_missing = [
            name for name in missing_columns if not stored or name in stored.undelivered
        ]
        # This option only applies to path-based writes; saveAsTable would drop other partitions.
        writer = parquet_writer(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).save(self._folder_of(definition))
        self._publish(replace(definition, undelivered=still_missing))

    def append_batch(self, df: DataFrame, batch_id: str) -> bool:
        """Idempotently append ``df`` by column name and return whether the batch was new.

        New columns are added to the schema. The batch is staged and its files are moved in once
        the write is committed, so a retry after a failure at any point completes the append.
        """
        definition = self._widened(df)
        label = _format_batch_label(batch_id)
        folder = self._folder_of(definition)
        staging_path = f"{folder}/_batches/{label}"
        is_new = not self.storage.is_committed(staging_path)
        if is_new:
            parquet_writer(df).save(staging_path)
        for file in self.storage.entries(staging_path):
            self.storage.move(file.path, f"{folder}/{label}-{file.name}")
        self._publish(definition)
        return is_new

    def batches(self) -> list[str]:
        """Return the IDs of the table's committed batches."""
        entries = self.storage.entries(f"{self.folder}/_batches")
        labels = (
            entry.name for entry in entries if self.storage.is_committed(entry.path)
        )
        return [
            unquote(label.removeprefix(_format_batch_label(""))) for label in labels
        ]

    def register(self, definition: TableDefinition) -> None:
        """Register the table in the catalog, creating the layer's database if needed."""
        stored = self._stored_definition()
        self._publish(replace(definition, load=stored and stored.load))

    def _publish(self, definition: TableDefinition) -> None:
        definition_json = json.dumps(asdict(definition))
        with self._lock:
            self._own_stamp()
            if definition_json != self._stored_text():
                self.storage.write_text(self._definition_path, definition_json)
            self._enter_in_catalog(definition_json)

    def _enter_in_catalog(self, definition_json: str) -> None:
        """Recreate the catalog entry. IF [NOT] EXISTS guards against concurrent applications."""
        definition = TableDefinition(**json.loads(definition_json))
        sql = self.spark.sql
        name = self._sql_name
        column = definition.partition_by
        database_location = text_literal(self._database_path)
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {database_location}"
        )
        sql(f"DROP TABLE IF EXISTS {name}")
        partition_clause = f"PARTITIONED BY ({quoted(column)})" if column else ""
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_to_ddl(definition.schema)}) USING parquet {partition_clause} "
            f"LOCATION {text_literal(definition.location or self._folder_of(definition))} "
            f"COMMENT {text_literal(self._stamp(definition_json))}"
        )
        if definition.partitions:
            locations = definition.partitions.items()
            add_clauses = (
                f"PARTITION ({spec}) LOCATION {text_literal(path)}"
                for spec, path in locations
            )
            sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}")
        elif column:
            self.spark.catalog.recoverPartitions(name)

    def _stamp(self, definition_json: str) -> str:
        """Build a catalog entry's fingerprint from the table path and a hash of its definition."""
        return (
            f"{self.path} {hashlib.sha256(definition_json.encode()).hexdigest()[:16]}"
        )

    def _own_stamp(self) -> str | None:
        """Return the catalog entry's fingerprint, if any; raise if this lake doesn't own it."""
        with self._lock:
            if not self.spark.catalog.tableExists(self._sql_name):
                return None
            fingerprint = self.spark.catalog.getTable(self._sql_name).description or ""
        if fingerprint.rpartition(" ")[0] != self.path:
            raise FileExistsError(
                f"{self.name} is taken by a table that is not at {self.path}"
            )
        return fingerprint

    def _spare_load(self) -> str:
        self._own_stamp()
        active_load = (self._stored_definition() or TableDefinition({})).load
        return next(name for name in _LOAD_FOLDERS if name != active_load)

    def _folder_of(self, definition: TableDefinition) -> str:
        return f"{self.path}/{definition.load}" if definition.load else self.path

    def _widened(
        self, df: DataFrame, partition_by: str | None = None
    ) -> TableDefinition:
        """Return the definition with an evolved schema: existing columns, then new ones in ``df``."""
        self._own_stamp()
        stored = self._stored_definition() or TableDefinition({}, partition_by)
        if stored.location or stored.partitions or stored.partition_by != partition_by:
            raise ValueError(
                f"rows can't be added to {self.name} in this way, given its layout"
            )
        if mismatched := [
            name for name, dtype in df.dtypes if stored.schema.get(name, dtype) != dtype
        ]:
            raise TypeError(
                f"{self.name} stores these columns with another type: {mismatched}"
            )
        return replace(stored, schema=stored.schema | dict(df.dtypes))

    def _stored_definition(self) -> TableDefinition | None:
        definition_json = self._stored_text()
        return (
            TableDefinition(**json.loads(definition_json)) if definition_json else None
        )

    def _stored_text(self) -> str | None:
        path = self._definition_path
        return self.storage.first_line(path) if self.storage.exists(path) else None


def _format_batch_label(batch_id: str) -> str:
    return f"batch-{quote(batch_id, safe='')}"


class Lake:
    """The Bronze, Silver and Gold layers under one root, on any storage Spark can access.

    Their databases are ``<prefix>_bronze``, ``<prefix>_silver`` and ``<prefix>_gold``. Lakes that
    share a catalog need different prefixes; using a table name owned by another lake is an error.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "flights") -> None:
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.absolute(root)
        self.prefix = prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake in shared scratch storage, with a unique database prefix."""
        return cls(
            spark, scratch_path(spark, "lake"), f"flights_{uuid.uuid4().hex[:8]}"
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query after ensuring that every stored table is registered."""
        for layer in LAYERS:
            for entry in self.storage.entries(f"{self.root}/{layer}"):
                if entry.is_folder:
                    self.table(layer, entry.name).exists()
        return self.spark.sql(query)

    def table(self, layer: str, name: str) -> Table:
        return Table(self, layer, name)

    def bronze(self, name: str) -> Table:
        """Return a Bronze table: source data that is typed and validated but otherwise unchanged."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a Silver table: aggregated data."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return a Gold table: analysis-ready data."""
        return self.table("gold", name)
