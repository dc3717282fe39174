"""Test each streaming job with a restart, a replay of its last batch, and late-arriving data."""

import pytest

from aerolake.operators.summaries import BY_AIRPORT, DAILY, HOURLY
from aerolake.plans import bronze, silver
from aerolake.regression.design import FEATURES, select_complete_cases
from aerolake.regression.least_squares import fit
from aerolake.regression.scoring import store_model
from aerolake.sources.lake import Lake
from aerolake.streaming import jobs
from aerolake.streaming.feed import read_parquet_stream
from tests.support import (
    make_airlines,
    make_airports,
    assert_same_rows,
    make_edge_case_flights,
    make_flights,
    reopen_in_new_session,
    make_late_flights,
    make_raw_flights,
    collect_sorted_rows,
    write_delivery,
)


@pytest.fixture
def lake(spark, tmp_path):
    return reopen_in_new_session(Lake(spark, str(tmp_path / "lake")))


@pytest.fixture
def run_with_a_stop(spark, lake, tmp_path):
    """Run the job once per batch, deleting checkpoint commits between runs to simulate a crash."""

    def run(job, *batches):
        feed_dir = str(tmp_path / "feed")
        for batch in batches:
            for commit_file in tmp_path.glob("lake/**/_checkpoint/commits/*"):
                commit_file.unlink()
            batch.coalesce(1).write.parquet(feed_dir, mode="append")
            stream = read_parquet_stream(
                spark, feed_dir, dict(batch.dtypes), files_per_batch=1
            )
            job(reopen_in_new_session(lake), stream).awaitTermination()
        return reopen_in_new_session(lake)

    return run


def test_raw_records_are_ingested_or_rejected_exactly_once(spark, run_with_a_stop):
    records = [{"day": "2.0"}, {"day": "2.5"}, {"airline": "NA"}, {"cancelled": "Y"}]
    raw = make_raw_flights(spark, *records)
    batches = raw.filter("record_id <= 2"), raw.filter("record_id > 2")
    lake = run_with_a_stop(jobs.ingest_bronze, *batches)
    ingested = collect_sorted_rows(
        lake.bronze("flights").read(), "record_id", "day", "cancelled"
    )
    assert ingested == [(1, 2, 0), (4, 1, None)]
    rejected = collect_sorted_rows(
        lake.bronze(jobs.REJECTED_TABLE).read(), "record_id", "day", "airline"
    )
    assert rejected == [(2, "2.5", "AA"), (3, "1", "NA")]


def test_each_record_is_in_exactly_one_table_after_reload(
    spark, run_with_a_stop, tmp_path
):
    raw = make_raw_flights(spark, {}, {"day": "x"}, {"year": "x"}, {})
    lake = run_with_a_stop(jobs.ingest_bronze, raw.filter("record_id <= 2"))
    bronze.ingest(lake, write_delivery(tmp_path / "source"))
    lake = run_with_a_stop(jobs.ingest_bronze, raw.filter("record_id > 2"))
    assert collect_sorted_rows(lake.bronze("flights").read(), "record_id") == [
        (None,)
    ] * 3 + [(1,), (4,)]
    assert collect_sorted_rows(
        lake.bronze(jobs.REJECTED_TABLE).read(), "record_id"
    ) == [(2,), (3,)]


def test_deduplicates_across_batches_and_restarts(spark, run_with_a_stop):
    first = make_late_flights(
        spark, {"record_id": 1}, {"record_id": 1}, {"record_id": 2}
    )
    second = make_late_flights(spark, {"record_id": 2}, {"record_id": 3})
    lake = run_with_a_stop(jobs.drop_resent, first, second)
    assert collect_sorted_rows(
        lake.bronze(jobs.DISTINCT_LATE_TABLE).read(), "record_id"
    ) == [(1,), (2,), (3,)]


def test_streamed_daily_table_matches_batch_result(spark, run_with_a_stop):
    flights = make_edge_case_flights(spark)
    batches = flights.filter("record_id > 2"), flights.filter("record_id <= 2")
    daily = run_with_a_stop(jobs.maintain_daily, *batches).silver(DAILY.name).read()
    assert_same_rows(
        collect_sorted_rows(daily, *DAILY.columns), DAILY.of(flights).collect()
    )


def test_streaming_into_daily_table_preserves_existing_data(
    spark, lake, run_with_a_stop
):
    flights = make_edge_case_flights(spark)
    lake.bronze("flights").overwrite(flights.filter("record_id > 2"))
    silver.build(lake)
    batches = flights.filter("record_id = 1"), flights.filter("record_id = 2")
    run_with_a_stop(jobs.maintain_daily, *batches)
    daily = lake.silver(DAILY.name)
    assert_same_rows(
        collect_sorted_rows(daily.read(), *DAILY.columns), DAILY.of(flights).collect()
    )
    silver.build(lake)
    assert collect_sorted_rows(daily.read(), "sum(total_flights)") == [(7,)]


def test_airport_summaries_are_upserted(spark, lake, run_with_a_stop):
    lake.bronze("flights").overwrite(make_flights(spark, {"departure_delay": 10}))
    null_origin = {"origin_airport": None}
    first = make_late_flights(
        spark, null_origin, {"departure_delay": 20, "cancelled": None}
    )
    second = make_late_flights(spark, null_origin, {"origin_airport": "NEW"})
    airports = (
        run_with_a_stop(jobs.upsert_airports, first, second)
        .silver(BY_AIRPORT.name)
        .read()
    )
    assert collect_sorted_rows(airports) == [
        (None, 2, 0, 0, None, 0),
        ("LAX", 2, 2, 0, 15, 0),
        ("NEW", 1, 0, 0, None, 0),
    ]


def test_late_data_updates_existing_hourly_aggregate(spark, run_with_a_stop):
    july_flight = {"scheduled_departure": "5", "month": 7}
    first = make_flights(spark, {"scheduled_departure": "905"}, july_flight)
    second = make_flights(spark, {"scheduled_departure": "0959", "cancelled": 1})
    hourly = (
        run_with_a_stop(jobs.maintain_hourly, first, second).silver(HOURLY.name).read()
    )
    actual = collect_sorted_rows(
        hourly, "flight_month", "hour", "total_flights", "total_cancelled"
    )
    assert actual == [(201501, 9, 2, 1), (201507, 0, 1, 0)]


def test_worst_arrivals_update_across_batches_and_keep_ties(spark, run_with_a_stop):
    delays = [("AA", 50), ("BB", 30), ("CC", None), ("AA", 60), ("BB", 30), ("BB", 29)]
    flights = make_flights(
        spark,
        *({"airline": airline, "arrival_delay": delay} for airline, delay in delays),
    )
    batches = flights.filter("record_id <= 3"), flights.filter("record_id > 3")
    worst_arrivals = run_with_a_stop(jobs.track_worst_arrivals, *batches).silver(
        jobs.WORST_ARRIVALS_TABLE
    )
    assert collect_sorted_rows(worst_arrivals.read(), "record_id") == [(2,), (4,), (5,)]


def test_streamed_flights_are_enriched_exactly_once(spark, lake, run_with_a_stop):
    lake.bronze("airlines").overwrite(make_airlines(spark, "AA"))
    lake.bronze("airports").overwrite(make_airports(spark, "LAX"))
    batches = make_late_flights(spark, {}), make_late_flights(
        spark, {}, {"airline": None}
    )
    gold = (
        run_with_a_stop(jobs.enrich_gold, *batches)
        .gold(jobs.STREAMED_GOLD_TABLE)
        .read()
    )
    assert collect_sorted_rows(gold, "record_id", "airline_name") == [
        (1, "AA Air"),
        (1, "AA Air"),
        (2, None),
    ]


def test_streamed_flights_are_scored_with_stored_model(spark, lake, run_with_a_stop):
    def make_row(departure_delay, arrival_delay):
        return dict.fromkeys(FEATURES, 0) | {
            "departure_delay": departure_delay,
            "arrival_delay": arrival_delay,
        }

    store_model(
        lake,
        fit(
            select_complete_cases(make_flights(spark, make_row(0, 1), make_row(10, 21)))
        ),
    )
    first = make_late_flights(spark, make_row(5, 15), make_row(None, 15))
    second = make_late_flights(spark, make_row(1, None))
    scores = (
        run_with_a_stop(jobs.score_delays, first, second).gold(jobs.SCORES_TABLE).read()
    )
    assert_same_rows(
        collect_sorted_rows(scores, "predicted", "residual"), [(3, None), (11, 4)]
    )


def test_each_batch_is_visible_while_stream_is_running(spark, lake, tmp_path):
    feed_dir = str(tmp_path / "feed")
    late_flights = make_late_flights(spark, {}, {})
    late_flights.limit(0).write.parquet(feed_dir)
    query = jobs.drop_resent(
        lake,
        read_parquet_stream(spark, feed_dir, dict(late_flights.dtypes)),
        "100 milliseconds",
    )
    try:
        for count in (1, 2):
            late_flights.filter(f"record_id <= {count}").coalesce(1).write.parquet(
                feed_dir, mode="append"
            )
            query.processAllAvailable()
            assert lake.bronze(jobs.DISTINCT_LATE_TABLE).read().count() == count
    finally:
        query.stop()


def test_stream_raises_if_sink_table_was_written_by_batch_job(spark, lake, tmp_path):
    late_flights = make_late_flights(spark, {})
    lake.bronze(jobs.DISTINCT_LATE_TABLE).overwrite(late_flights)
    with pytest.raises(FileExistsError):
        jobs.drop_resent(
            lake, read_parquet_stream(spark, str(tmp_path), dict(late_flights.dtypes))
        )
