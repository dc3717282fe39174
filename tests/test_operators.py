"""Tests for DataFrame operators on edge cases and against brute-force implementations."""

import random

import numpy as np
import pytest
from aerolake.operators.duplicates import find_duplicate_keys
from aerolake.operators.joins import lookup_join
from aerolake.operators.leaders import get_max_rows_per_group
from aerolake.operators.stacking import union_by_name
from aerolake.operators.summaries import BY_AIRPORT, DAILY, MONTHLY, with_scheduled_hour
from aerolake.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    make_edge_case_flights,
    make_flights,
    largest_task_share,
    collect_sorted_rows,
)


def test_cancelled_flights_count_as_delayed_but_are_excluded_from_daily_means(spark):
    expected = [
        (2015, 1, 1, 4, 3, 1, 35 / 3, 95 / 3),
        (2015, 1, 2, 2, 0, 0, -1.5, 16),
        (2015, 2, 1, 2, 0, 2, None, None),
        (2015, 4, 1, 1, 1, 0, 4, -2),
    ]
    assert_same_rows(DAILY.of(make_edge_case_flights(spark)).collect(), expected)


def test_monthly_means_include_cancelled_flights_and_on_time_threshold_is_inclusive(
    spark,
):
    expected = [
        (1, "AA", 3, 2, 0, 95 / 3, 100 / 3),
        (1, "BB", 3, 1, 1, 16, 0),
        (2, "BB", 1, 0, 1, 10, 100),
        (2, "CC", 1, 0, 1, None, 0),
        (4, "ZZ", 1, 1, 0, -2, 100),
    ]
    assert_same_rows(MONTHLY.of(make_edge_case_flights(spark)).collect(), expected)


def test_weather_delay_pct_can_exceed_100_and_is_zero_without_delays(spark):
    expected = [
        ("10397", 1, 1, 0, 4, 0),
        ("JFK", 2, 0, 2, None, 0),
        ("LAX", 4, 3, 1, 35 / 3, 125),
        ("SFO", 2, 0, 0, -1.5, 0),
    ]
    assert_same_rows(BY_AIRPORT.of(make_edge_case_flights(spark)).collect(), expected)


@pytest.mark.parametrize(
    "summary", [DAILY, MONTHLY, BY_AIRPORT], ids=lambda summary: summary.name
)
def test_merged_partial_aggregates_match_full_aggregation(spark, summary):
    null_key_row = {
        "month": None,
        "origin_airport": None,
        "cancelled": None,
        "departure_delay": 9,
    }
    flights = union_by_name(
        [make_edge_case_flights(spark), make_flights(spark, null_key_row, null_key_row)]
    )
    batches = (
        flights.filter(condition)
        for condition in ("record_id = 1", "record_id > 1", "false")
    )
    merged = summary.merge(union_by_name(map(summary.partial, batches)))
    assert_same_rows(
        collect_sorted_rows(merged, *summary.columns), summary.of(flights).collect()
    )


def test_with_scheduled_hour_drops_invalid_dates_and_times(spark):
    times = ["5", "2359", "2400", "1260", "TBD", None]
    rows = [{"scheduled_departure": time} for time in times]
    flights = make_flights(
        spark, *rows, {"scheduled_departure": "900", "month": 2, "day": 30}
    )
    assert collect_sorted_rows(with_scheduled_hour(flights), "record_id", "hour") == [
        (1, 0),
        (2, 23),
    ]


@pytest.mark.usefixtures("either_join_strategy")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, how):
    facts = create_local_df(
        spark, ({"k": k} for k in [1, 1, 1, 2, 3, None]), {"k": "int"}
    )
    lookup_rows = ({"k": k, "v": v} for v, k in enumerate([1, 2, 2, 4, None]))
    lookup = create_local_df(spark, lookup_rows, {"k": "int", "v": "int"})
    joined = lookup_join(facts, lookup, {"k": "k"}, how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "k", how)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_join_mitigates_key_skew_without_broadcast(spark):
    facts = spark.range(0, 3200, numPartitions=32).selectExpr("id", "id * 0 AS k")
    joined = lookup_join(facts, spark.range(5).toDF("key"), {"k": "key"}, "inner")
    assert largest_task_share(joined) < 1 / 3


@pytest.mark.usefixtures("either_join_strategy")
def test_find_duplicate_keys_is_null_safe_and_counts_distinct_versions(spark):
    flights = make_flights(
        spark,
        {"flight_number": "7"},
        {"flight_number": "7"},
        {"flight_number": "7", "distance": 1},
        {"tail_number": "7"},
        {},
        {},
    )
    duplicates = find_duplicate_keys(
        flights, ["flight_number", "tail_number"], "record_id"
    )
    assert collect_sorted_rows(duplicates) == [
        (None, None, 2, 1, 5, 6),
        ("7", None, 3, 2, 1, 3),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_find_duplicate_keys_handles_sequential_and_boundary_integers(spark):
    duplicate_keys = [-(2**63), -1, 63, 64, 2**63 - 1]
    keys = [*{*range(-200, 200), *duplicate_keys}, *duplicate_keys]
    df = create_local_df(spark, ({"key": key} for key in keys), {"key": "bigint"})
    assert collect_sorted_rows(find_duplicate_keys(df, ["key"])) == [
        (key, 2, 1) for key in duplicate_keys
    ]


@pytest.mark.usefixtures("either_join_strategy")
def test_max_rows_per_group_keeps_ties_and_null_groups(spark):
    delays = [("AA", 5), ("AA", 9), ("AA", 9), ("BB", -3), (None, 1), (None, 0)]
    flights = make_flights(
        spark, *({"airline": a, "arrival_delay": d} for a, d in delays)
    )
    max_rows = get_max_rows_per_group(flights, ["airline"], "arrival_delay")
    assert collect_sorted_rows(max_rows, "record_id") == [(2,), (3,), (4,), (5,)]
