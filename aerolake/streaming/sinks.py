"""Exactly-once streaming sinks for lake tables.

``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
available data and then stops (``availableNow``), which suits scheduled runs.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolake.sources.lake import TableDefinition, Table


def start_append_stream(
    table: Table, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a dedicated table using Spark's transactional file sink."""
    # Readers only see files listed in the sink's metadata log, so existing files would be hidden.
    storage, table_dir = table.storage, table.folder
    if storage.entries(table_dir) and not storage.exists(
        f"{table_dir}/_spark_metadata"
    ):
        raise FileExistsError(f"{table.name} holds rows that no stream wrote")
    table.register(TableDefinition(dict(stream_df.dtypes)))
    return (
        _build_stream_writer(table, stream_df, every).format("parquet").start(table_dir)
    )


def for_each_batch(
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its id. A restart may replay the last batch.

    Batch ids include the checkpoint's query id, so a new query never reuses an earlier one's ids.
    """
    metadata_path = f"{_checkpoint_path(table)}/metadata"

    def write_with_unique_id(batch_df: DataFrame, epoch_id: int) -> None:
        write_batch(
            batch_df,
            f"stream-{json.loads(table.storage.first_line(metadata_path))['id']}-{epoch_id}",
        )

    return (
        _build_stream_writer(table, stream_df, every)
        .foreachBatch(write_with_unique_id)
        .start()
    )


def has_checkpoint(table: Table) -> bool:
    """Return whether the table has a checkpoint to resume from. Replacing the table resets it."""
    return table.storage.exists(_checkpoint_path(table))


def _checkpoint_path(table: Table) -> str:
    return f"{table.folder}/_checkpoint"


def _build_stream_writer(
    table: Table, stream_df: DataFrame, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", _checkpoint_path(table)
    )
