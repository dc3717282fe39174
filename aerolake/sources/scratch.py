"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession

from aerolake.functions.sql import alias_exprs
from aerolake.session import settings
from aerolake.sources.storage import Storage, escape_glob_path, parquet_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared folder, valid until the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the result a known size.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, prefix))


class Workspace:
    """Shared storage for a job's intermediate results, deleted when the ``with`` block exits.

    Inside the block, each step's shuffle files are cleaned up as soon as it is materialized, so a
    multi-step job only needs enough disk for its largest step. Use :func:`materialize` for results
    that must outlive the block.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, prefix)
        self._storage = Storage(spark, self._folder)
        self._paths: dict[DataFrame, str] = {}
        self._on_exit = ExitStack()

    def __enter__(self) -> Self:
        self._on_exit.enter_context(settings(self._spark, _SHUFFLE_CLEANUP_CONF))
        self._on_exit.callback(self._storage.remove, self._folder)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._on_exit.close()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the workspace and read them back, like :func:`materialize`."""
        path = f"{self._folder}/{uuid.uuid4().hex[:12]}"
        materialized_df = _write_and_read(rows, path)
        self._paths[materialized_df] = path
        return materialized_df

    def store_measured(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and compute named SQL aggregates over them in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, *alias_exprs(**aggregates))),
            observation.get,
        )

    def path_of(self, materialized_df: DataFrame) -> str:
        """Return the storage path of a DataFrame returned by :meth:`store`."""
        return self._paths[materialized_df]

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files of a DataFrame returned by :meth:`store`. It must not be read again."""
        self._storage.remove(self._paths.pop(materialized_df))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder; nothing outside it is modified."""
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = Storage(
                spark, shared_folder
            ).make_temporary_folder(shared_folder)
        return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
