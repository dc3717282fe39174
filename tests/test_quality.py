"""Tests that data quality checks report each violation type separately, using synthetic data."""

import pytest

from aerolake.errors import DataQualityError
from aerolake.quality import consistency, files, tables
from aerolake.schemas import AIRLINES
from aerolake.sources.tables import create_local_df
from tests.support import (
    FLIGHT_HEADER,
    make_airlines,
    make_airports,
    make_flights,
    make_raw_flights,
    collect_sorted_rows,
)

# Delivery name -> (file overridden in a valid delivery, contents, status, bad record count).
INVALID_DELIVERIES = {
    "absent": ("airlines", None, "missing_file", 0),
    "zero_bytes": ("flights", "", "empty_file", 0),
    "header_only": ("flights", "YEAR,YEAR\n\n", "no_rows", 0),
    "name_twice": (
        "airlines",
        "IATA_CODE,AIRLINE, airline\nAA,,\n",
        "repeated_column",
        0,
    ),
    "no_city": ("airports", "IATA_CODE,AIRPORT\nLAX,\n", "missing_column", 0),
    "null_keys": (
        "flights",
        f"{FLIGHT_HEADER}\nx,1,1,NA,A,B\n15,1\nx,1,1,A,A,B\n",
        "null_key",
        2,
    ),
    "blank_lines": (
        "airlines",
        "IATA_CODE,AIRLINE\n \nAA,One\n\n\t \r\n",
        "null_key",
        2,
    ),
    "bad_year": (
        "flights",
        f"{FLIGHT_HEADER}\nx,1,1,AA,A,B\n1.5,1,1,AA,A,B\n",
        "bad_type",
        1,
    ),
    "numeric_codes": ("airlines", "IATA_CODE,AIRLINE\n1,One\n2e0,Two\n", "bad_type", 2),
}


def check_headers(spark, deliveries, enforce):
    return files.check_columns(files.read_header_lines(spark, deliveries), enforce)


def test_not_null_check_fails_on_missing_keys_and_empty_tables(spark):
    dfs = {
        "good": make_airlines(spark, " "),
        "bad": make_airlines(spark, "NA", None, "AA"),
    }
    dfs["empty"] = make_airlines(spark)
    keys = dict.fromkeys(dfs, ["iata_code"])
    assert collect_sorted_rows(
        tables.check_not_null(dfs, keys).drop("column_name")
    ) == [
        ("bad", 3, 2, False),
        ("empty", 0, 0, False),
        ("good", 1, 0, True),
    ]
    tables.check_not_null({"good": dfs["good"]}, keys, enforce=True)
    with pytest.raises(DataQualityError, match="keys are missing"):
        tables.check_not_null(dfs, keys, enforce=True)


def test_length_check_counts_characters_not_bytes(spark):
    max_lengths = {"codes": {"iata_code": 2}}
    valid_dfs = {"codes": make_airlines(spark, "ñ\U0001f6eb", None)}
    report = tables.check_lengths(valid_dfs, max_lengths, enforce=True)
    assert collect_sorted_rows(report) == [("codes", "iata_code", 2, 2, 0)]
    with pytest.raises(DataQualityError, match="too long"):
        tables.check_lengths(
            {"codes": make_airlines(spark, "AA ")}, max_lengths, enforce=True
        )


def test_type_check_fails_only_on_non_numeric_date_parts(spark):
    raw = make_raw_flights(
        spark, {"day": "1.0"}, {"day": "NA"}, {"day": "1.5", "distance": "far"}
    )
    report = tables.check_types(raw, enforce=True).filter(
        "column_name IN ('day', 'distance')"
    )
    assert collect_sorted_rows(report) == [
        ("day", 1, 1, 0, 1, 3),
        ("distance", 0, 2, 1, 0, 3),
    ]
    with pytest.raises(DataQualityError, match="not numeric"):
        tables.check_types(make_raw_flights(spark, {"month": "Jan"}), enforce=True)


@pytest.mark.usefixtures("either_join_strategy")
def test_primary_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [("AA", "A")] * 3 + [("BB", "B"), ("BB", None), (None, "x"), (None, "y")]
    airlines = create_local_df(
        spark, ({"iata_code": c, "airline": n} for c, n in rows), AIRLINES.schema
    )
    dfs = {"listed": airlines, "empty": airlines.limit(0)}
    keys = dict.fromkeys(dfs, "iata_code")
    assert collect_sorted_rows(
        tables.check_primary_keys(dfs, keys).drop("key_column")
    ) == [
        ("empty", 0, 0, 0, 0, 0, True),
        ("listed", 7, 2, 2, 3, 1, False),
    ]
    with pytest.raises(DataQualityError, match="listed"):
        tables.check_primary_keys(dfs, keys, enforce=True)


@pytest.fixture
def lists(spark):
    airlines = make_airlines(spark, "AA", "AA")
    airports = make_airports(spark, "LAX", "JFK")
    return {"airlines": airlines, "airports": airports}


def test_foreign_keys_require_exact_match_in_referenced_table(spark, lists):
    lowercase_row = {"origin_airport": "lax"}
    flights = make_flights(
        spark, {"airline": None}, {"airline": "LAX"}, lowercase_row, lowercase_row
    )
    assert collect_sorted_rows(
        tables.check_foreign_keys({"flights": flights}, lists).drop("table_name")
    ) == [
        ("airline", "LAX", 1, 2),
        ("origin_airport", "lax", 2, 3),
    ]
    tables.check_foreign_keys({"flights": flights.limit(1)}, lists, enforce=True)
    with pytest.raises(DataQualityError, match="unknown codes"):
        tables.check_foreign_keys({"flights": flights}, lists, enforce=True)


def test_consistency_check_counts_violations_per_rule(spark):
    overrides = [
        {"month": 2, "day": 29},
        {"scheduled_departure": "2400"},
        {"cancelled": 2},
        {"cancelled": 1},
        {"cancellation_reason": "A"},
        {"cancelled": 1, "cancellation_reason": "b"},
        {"cancelled": 1, "cancellation_reason": "B", "arrival_delay": 0},
        {"arrival_delay": 15, "weather_delay": 15},
        {"year": 2016, "month": 2, "day": 29, "arrival_delay": 14},
    ]
    flights = make_flights(
        spark, *({"scheduled_departure": "5"} | override for override in overrides)
    )
    report = consistency.check_consistency(flights)
    expected = [
        (record_id, rule, 9, 1) for record_id, rule in enumerate(consistency.RULES, 1)
    ]
    assert (
        collect_sorted_rows(
            report, "first_record_id", "rule", "total_flights", "violations"
        )
        == expected
    )
    with pytest.raises(DataQualityError, match="contradict"):
        consistency.check_consistency(flights, enforce=True)
