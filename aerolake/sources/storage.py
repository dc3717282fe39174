"""File metadata operations, using the same Hadoop FileSystem API as Spark."""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameWriter

_COMMIT_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileEntry:
    """A file or folder, identified by its fully qualified path."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class Storage:
    """A wrapper around the file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return a qualified path as a percent-encoded URI, matching ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_committed(self, folder: str) -> bool:
        """Return whether the folder has the commit marker that :func:`parquet_writer` jobs write."""
        return self.exists(f"{folder}/{_COMMIT_MARKER}")

    def mark_committed(self, folder: str) -> None:
        """Write the commit marker to flag a folder as complete."""
        self.write_text(f"{folder}/{_COMMIT_MARKER}", "")

    def holds(self, path: str) -> bool:
        """Return whether a path is on this file system, so that files can be moved from it."""
        other_fs = self._path(path).getFileSystem(self._files.getConf())
        return other_fs.getUri().equals(self._files.getUri())

    def entries(self, folder: str, include_hidden: bool = False) -> list[FileEntry]:
        """List a folder's entries sorted by name, or return an empty list if it doesn't exist.

        Like Spark, this skips names that start with an underscore or a dot, unless
        ``include_hidden`` is set.
        """
        if not self.exists(folder):
            return []
        all_entries = (
            FileEntry(
                status.getPath().toString(), status.getLen(), status.isDirectory()
            )
            for status in self._files.listStatus(self._path(folder))
        )
        filtered = (
            entry
            for entry in all_entries
            if include_hidden or not entry.name.startswith(("_", "."))
        )
        return sorted(filtered, key=lambda entry: entry.name)

    def first_line(self, path: str) -> str | None:
        """Return a UTF-8 file's first line without its line ending, or None if the file is empty."""
        with closing(self._files.open(self._path(path))) as stream:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            return getattr(self._jvm, "java.io.BufferedReader")(reader).readLine()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, creating parent folders as needed."""
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(text.encode())

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
        folder = self.absolute(f"{parent}/aerolake-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a scratch folder created by this run."""
        self._files.delete(self._path(folder), True)


def escape_glob_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Snappy Parquet writer that overwrites its target, regardless of session defaults."""
    options = {
        "compression": "snappy",
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.format("parquet").mode("overwrite").options(**options)
