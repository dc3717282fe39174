"""Test report ties, ordering and edge cases; use brute force where there is no reference SQL."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolake.operators.summaries import MONTHLY
from aerolake.reports import network, sketches, trends
from aerolake.sources.tables import read_table
from tests.support import (
    make_airlines,
    assert_same_rows,
    make_edge_case_flights,
    make_flights,
    collect_sorted_rows,
)


def collect_in_order(df, *columns):
    return [tuple(row[name] for name in columns) for row in df.collect()]


def make_route_flights(spark, *routes, **overrides):
    rows = (
        {"origin_airport": src, "destination_airport": dst, **overrides}
        for src, dst in routes
    )
    return make_flights(spark, *rows)


@pytest.fixture
def flights(spark):
    return make_edge_case_flights(spark)


@pytest.fixture
def airlines(spark):
    return make_airlines(spark, "AA", "BB", "CC")


def test_month_over_month_compares_with_previous_available_month(flights):
    assert collect_sorted_rows(trends.month_over_month(MONTHLY.of(flights))) == [
        (1, 6, None, None, None, "Ene"),
        (2, 2, 6, -4, -66.67, "Feb"),
        (4, 1, 2, -1, -50, "Abr"),
    ]


def test_rolling_7_day_window_uses_calendar_days(spark):
    days = [(2, 22), (2, 23), (2, 30), (3, 1)]
    flights = make_flights(
        spark, *({"month": month, "day": day} for month, day in days)
    )
    report = trends.airport_rolling_punctuality(flights)
    assert collect_sorted_rows(report, "day(flight_date)", "flights_7d") == [
        (1, 2),
        (22, 1),
        (23, 2),
    ]


@pytest.mark.usefixtures("either_join_strategy")
def test_min_legs_are_computed_per_airline_without_hop_limit(spark):
    size = 2 * network.HOPS_PER_JOB + 3
    ring = make_route_flights(
        spark, *((str(i), str((i + 1) % size)) for i in range(size)), ("3", "3")
    )
    shortcuts = make_route_flights(spark, "05", cancelled=1).union(
        make_route_flights(spark, "06", airline="BB")
    )
    expected = [
        ("AA", str(src), str(dst), (dst - src) % size)
        for src in range(size)
        for dst in range(size)
        if src != dst
    ]
    actual = collect_sorted_rows(network.route_min_legs(ring.union(shortcuts)))
    assert actual == sorted([*expected, ("BB", "0", "6", 1)])


def exact_pagerank(edges, damping):
    """Compute exact PageRank scores by solving the linear system directly."""
    airports = sorted({airport for edge in edges for airport in edge})
    adjacency = np.zeros((len(airports), len(airports)))
    for (origin, destination), count in Counter(edges).items():
        adjacency[airports.index(origin), airports.index(destination)] = count
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    system = (
        np.eye(len(airports))
        - damping * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    scores = np.linalg.solve(
        system, np.full(len(airports), (1 - damping) / len(airports))
    )
    return zip(
        airports, adjacency.sum(axis=1), adjacency.sum(axis=0), scores, strict=True
    )


def test_pagerank_matches_exact_solution(spark, data_dir):
    flights = read_table(spark, data_dir, "flights")
    edges = collect_sorted_rows(
        flights.filter("cancelled != 1"), "origin_airport", "destination_airport"
    )
    assert_same_rows(
        network.airport_pagerank(flights).collect(), exact_pagerank(edges, 0.85)
    )


def test_pagerank_handles_self_loops_dangling_nodes_and_disconnected_components(spark):
    edges = ["AB", "AB", "AC", "BC", "CA", "CC", "CD", "EA", "XY", "YX"]
    ranked = network.airport_pagerank(make_route_flights(spark, *edges))
    assert_same_rows(ranked.collect(), exact_pagerank(list(map(tuple, edges)), 0.85))


def test_empty_network_returns_empty_reports(spark):
    cancelled = make_flights(spark, {"cancelled": 1})
    assert network.airport_pagerank(cancelled).count() == 0
    assert network.route_min_legs(cancelled).count() == 0


@pytest.fixture
def many_flights(spark, data_dir):
    edge_case = {"origin_airport": "ODD", "tail_number": "", "departure_delay": 3}
    hub_rows = (
        {"origin_airport": "HUB", "tail_number": f"N{n}", "arrival_delay": n**1.5 % 977}
        for n in range(20_000)
    )
    return read_table(spark, data_dir, "flights").union(
        make_flights(spark, edge_case, edge_case, *hub_rows)
    )


def test_approximate_quantiles_are_within_rank_error(many_flights):
    values = defaultdict(list)
    operated = many_flights.filter("cancelled = 0")
    delay_columns = ("departure_delay", "arrival_delay")
    for airport, *delays in collect_sorted_rows(
        operated, "origin_airport", *delay_columns
    ):
        for name, value in zip(delay_columns, delays, strict=True):
            if value is not None:
                values[airport, name].append(value)
    report = sketches.delay_quantiles(many_flights).collect()
    assert {row[:2]: row.n_values for row in report} == {
        key: len(x) for key, x in values.items()
    }
    for row in report:
        observed = np.array(values[row[:2]])
        for name, level in sketches.DELAY_QUANTILES.items():
            assert np.mean(observed < row[name]) <= level + 0.002
            assert np.mean(observed <= row[name]) >= level - 0.002


def test_distinct_counts_are_within_five_percent(many_flights):
    groups = defaultdict(list)
    columns = ("origin_airport", "year", "tail_number", "airline", "flight_number")
    for row in many_flights.filter("cancelled != 1").select(*columns).collect():
        groups[row.origin_airport, row.year].append(row)
        groups[row.origin_airport, None].append(row)
    report = sketches.distinct_counts(many_flights).collect()
    assert {row[:2]: row.total_flights for row in report} == {
        k: len(x) for k, x in groups.items()
    }
    for row in report:
        aircraft = {flight.tail_number for flight in groups[row[:2]]} - {None}
        services = {
            flight[3:] for flight in groups[row[:2]] if flight.flight_number is not None
        }
        assert row[3:] == pytest.approx((len(aircraft), len(services)), rel=0.05)
