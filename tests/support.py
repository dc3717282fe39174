"""Helpers for building small test DataFrames and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from aerolake.schemas import AIRLINES, AIRPORTS, FLIGHTS, LATE_FLIGHTS, RAW_FLIGHTS
from aerolake.session import settings
from aerolake.sources.lake import Lake
from aerolake.sources.tables import create_local_df

DEFAULT_FLIGHT = {
    "year": 2015,
    "month": 1,
    "day": 1,
    "airline": "AA",
    "origin_airport": "LAX",
    "destination_airport": "JFK",
    "cancelled": 0,
}

FLIGHT_HEADER = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,CANCELLED"
DELAY_HEADER = "DEPARTURE_DELAY,ARRIVAL_DELAY,WEATHER_DELAY"
VALID_DELIVERY = {
    "flights": (
        f"{FLIGHT_HEADER},{DELAY_HEADER}\n"
        "2015,1,1,AA,LAX,JFK,0,10,5,\n2015,1,1,AA,LAX,JFK,0,30,40,20\n2015,2,1,AA,JFK,LAX,1,,,\n"
    ),
    "airlines": "IATA_CODE,AIRLINE\nAA,Alpha Air\n",
    "airports": "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY\nLAX,West Field,,,\nJFK,East Field,,,\n",
}

_EDGE_CASE_COLUMNS = (
    "month day airline flight_number origin_airport destination_airport scheduled_departure "
    "departure_delay arrival_delay cancelled cancellation_reason weather_delay"
).split()
_EDGE_CASE_ROWS = [
    (1, 1, "AA", "10", "LAX", "JFK", "5", 10, 15, 0, None, 0),
    (1, 1, "AA", "11", "LAX", "JFK", "600", 30, 40, 0, None, 20),
    (1, 1, "AA", "12", "LAX", "SFO", "1000", -5, 40, 0, None, 40),
    (1, 1, "BB", "20", "LAX", "JFK", "45", 8, None, 1, "B", None),
    (1, 2, "BB", "21", "SFO", "LAX", "700", 0, None, 0, None, None),
    (1, 2, "BB", "22", "SFO", "LAX", "800", -3, 16, 0, None, 2.5),
    (2, 1, "CC", "30", "JFK", "LAX", "900", None, None, 1, "A", None),
    (2, 1, "BB", "23", "JFK", "LAX", "930", None, 10, 1, "E", None),
    (4, 1, "ZZ", "40", "10397", "LAX", "1200", 4, -2, 0, None, None),
]


def data_folder(name: str) -> str:
    """Return the path to a generated dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and its siblings"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_flights(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build flights from per-row overrides of :data:`DEFAULT_FLIGHT`, with record IDs from 1."""
    records = (
        {"record_id": record_id, **DEFAULT_FLIGHT, **row}
        for record_id, row in enumerate(rows, 1)
    )
    return create_local_df(spark, records, FLIGHTS.schema)


def make_late_flights(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build late-arriving flights like :func:`make_flights`; ``batch_no`` defaults to 1."""
    defaults = {**DEFAULT_FLIGHT, "batch_no": 1}
    records = (
        {"record_id": record_id, **defaults, **row}
        for record_id, row in enumerate(rows, 1)
    )
    return create_local_df(spark, records, LATE_FLIGHTS)


def make_raw_flights(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build raw, string-typed flights like :func:`make_flights`."""
    defaults = {name: str(value) for name, value in DEFAULT_FLIGHT.items()}
    records = (
        {"record_id": record_id, **defaults, **row}
        for record_id, row in enumerate(rows, 1)
    )
    return create_local_df(spark, records, RAW_FLIGHTS)


def make_airlines(spark: SparkSession, *codes: str) -> DataFrame:
    rows = ({"iata_code": code, "airline": f"{code} Air"} for code in codes)
    return create_local_df(spark, rows, AIRLINES.schema)


def make_airports(spark: SparkSession, *codes: str) -> DataFrame:
    rows = ({"iata_code": code, "airport": f"{code} Field"} for code in codes)
    return create_local_df(spark, rows, AIRPORTS.schema)


def make_edge_case_flights(spark: SparkSession) -> DataFrame:
    """Build nine flights that cover most rules' edge cases, few enough to verify by hand."""
    return make_flights(
        spark,
        *(dict(zip(_EDGE_CASE_COLUMNS, row, strict=True)) for row in _EDGE_CASE_ROWS),
    )


def write_files(folder: Path, **contents: str | None) -> str:
    """Write each non-None value to ``<name>.csv`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        if content is not None:
            (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def write_delivery(folder: Path, **overrides: str | None) -> str:
    """Write a valid delivery with optional per-file overrides; None omits a file."""
    return write_files(folder, **VALID_DELIVERY | overrides)


def reopen_in_new_session(lake: Lake) -> Lake:
    """Reopen the lake under a new prefix to simulate a new application with an empty catalog."""
    return Lake(lake.spark, lake.root, f"later_{uuid.uuid4().hex[:8]}")


def stop(*_args, **_options) -> None:
    """Raise KeyboardInterrupt to simulate the application being interrupted at a patched step."""
    raise KeyboardInterrupt


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    return _sort_nulls_first(map(tuple, df.selectExpr(*columns or "*").collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the SQL."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = _sort_nulls_first(map(tuple, actual))
    expected = _sort_nulls_first(map(tuple, expected))
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, int | float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(0, 0) if value is None else (1, value) for value in row]
    )
