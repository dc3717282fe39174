"""The streaming jobs. Each takes a streaming DataFrame and returns its running query."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.cells import as_whole_number, is_missing
from aerolake.functions.sql import any_of
from aerolake.operators.conform import conform
from aerolake.operators.enrich import denormalise
from aerolake.operators.leaders import get_max_rows_per_group
from aerolake.operators.summaries import (
    BY_AIRPORT,
    DAILY,
    HOURLY,
    SummarySpec,
    with_scheduled_hour,
)
from aerolake.plans.late_batches import running_summary
from aerolake.regression.scoring import load_model, score_flights
from aerolake.schemas import BRONZE_KEYS, DATE_PARTS, FLIGHT_SCHEMA, ROUTE_COLUMNS
from aerolake.session import settings
from aerolake.sources.lake import Lake
from aerolake.sources.merging import MergedTable, Partitioning
from aerolake.streaming.sinks import start_append_stream, for_each_batch, has_checkpoint

REJECTED_TABLE = "flights_refused"
DISTINCT_LATE_TABLE = "late_flights"
WORST_ARRIVALS_TABLE = "worst_arrivals"
STREAMED_GOLD_TABLE = "vuelos_analitica_stream"
SCORES_TABLE = "delay_scores"

AIRLINE_MONTH = ("airline", "year", "month")
WORST_ARRIVAL_COLUMNS = (
    "record_id",
    *AIRLINE_MONTH,
    "flight_number",
    *ROUTE_COLUMNS,
    "arrival_delay",
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_bronze(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Cast raw records to the flight schema and append them to the Bronze flights table.

    Records with a missing key or a non-integer date part go to :data:`REJECTED_TABLE` instead,
    with their original values. After a Bronze reload, the stream reprocesses its source from the
    beginning and the rejected records table is truncated.
    """
    flights_table = lake.bronze("flights")
    rejected_table = lake.bronze(REJECTED_TABLE)
    if rejected_table.exists() and not has_checkpoint(flights_table):
        rejected_table.overwrite(rejected_table.read().limit(0))
    is_rejected = any_of(
        f"{as_whole_number(key)} IS NULL" if key in DATE_PARTS else is_missing(key)
        for key in BRONZE_KEYS
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        rejected_table.append_batch(batch_df.filter(is_rejected), batch_id)
        valid_df = conform(
            batch_df.filter(f"NOT {is_rejected}"), FLIGHT_SCHEMA, "record_id"
        )
        flights_table.append_batch(valid_df, batch_id)

    return for_each_batch(flights_table, raw, write_batch, every)


def drop_resent(
    lake: Lake, late: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by ``record_id``, appending first occurrences to :data:`DISTINCT_LATE_TABLE`.

    Duplicates can arrive arbitrarily late, so every id stays in the state store, which is
    distributed across the shuffle partitions and kept on disk rather than on the heap. Spark would
    shuffle all duplicates of a record to a single task, so each task first deduplicates locally
    with an Arrow UDF. Only the ids leave the JVM for that step.
    """
    is_first = arrow_udf(_is_first_in_chunk, "boolean").asNondeterministic()
    deduplicated_df = late.filter(is_first("record_id")).dropDuplicates(["record_id"])
    with settings(lake.spark, _ROCKSDB_STATE_CONF):
        return start_append_stream(
            lake.bronze(DISTINCT_LATE_TABLE), deduplicated_df, every
        )


def _is_first_in_chunk(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def maintain_daily(
    lake: Lake, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge flights that are not in Bronze into the daily Silver table, however late they arrive.

    The result matches a batch run over Bronze, if it exists, plus all flights streamed so far.
    """
    return _start_summary_merge(lake, DAILY, flights, every)


def upsert_airports(
    lake: Lake, late: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge flights that are not in Bronze into the per-airport Silver table."""
    return _start_summary_merge(lake, BY_AIRPORT, late, every)


def _start_summary_merge(
    lake: Lake, summary: SummarySpec, flights: DataFrame, every: str | None
) -> StreamingQuery:
    target = running_summary(lake, summary)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        target.merge(summary.partial(batch_df), batch_id)

    return for_each_batch(target.table, flights, write_batch, every)


def maintain_hourly(
    lake: Lake, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts per airport and scheduled hour. Late records update their scheduled hour.

    The table itself holds the state, and each batch rewrites only the affected month partitions.
    """
    by_month = Partitioning(
        "flight_month", "year(flight_date) * 100 + month(flight_date)"
    )
    target = MergedTable(lake.silver(HOURLY.name), HOURLY.merge, by_month)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        target.merge(HOURLY.partial(batch_df), batch_id)

    return for_each_batch(
        target.table, with_scheduled_hour(flights), write_batch, every
    )


def track_worst_arrivals(
    lake: Lake, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track the flights with the longest arrival delay per airline and month, including ties."""
    target = MergedTable(
        lake.silver(WORST_ARRIVALS_TABLE),
        lambda df: get_max_rows_per_group(df, AIRLINE_MONTH, "arrival_delay"),
    )
    arrivals_df = flights.filter("arrival_delay IS NOT NULL").selectExpr(
        *WORST_ARRIVAL_COLUMNS
    )
    return for_each_batch(target.table, arrivals_df, target.merge, every)


def enrich_gold(
    lake: Lake, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich flights with names from Bronze lookups and append to :data:`STREAMED_GOLD_TABLE`."""
    airlines = lake.bronze("airlines").read()
    airports = lake.bronze("airports").read()
    enriched_df = denormalise(flights, airlines, airports, keep=("record_id",))
    return start_append_stream(lake.gold(STREAMED_GOLD_TABLE), enriched_df, every)


def score_delays(
    lake: Lake, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score flights with the lake's saved delay model and append to :data:`SCORES_TABLE`."""
    return start_append_stream(
        lake.gold(SCORES_TABLE), score_flights(flights, load_model(lake)), every
    )
