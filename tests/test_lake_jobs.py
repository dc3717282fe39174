"""Tests for the Bronze, Silver and Gold jobs: outputs, input validation and failure recovery."""

from dataclasses import replace

import pytest

from aerolake.errors import DataQualityError
from aerolake.operators.stacking import union_by_name
from aerolake.operators.summaries import DAILY, MONTHLY
from aerolake.plans import (
    airport_codes,
    bronze,
    deliveries,
    gold,
    late_batches,
    refresh,
    silver,
)
from aerolake.sources.lake import Table
from tests.support import (
    DELAY_HEADER,
    FLIGHT_HEADER,
    make_airlines,
    make_airports,
    assert_same_rows,
    make_edge_case_flights,
    make_flights,
    reopen_in_new_session,
    make_late_flights,
    make_raw_flights,
    collect_sorted_rows,
    stop,
    write_delivery,
)


def test_ingest_casts_known_columns_and_preserves_extra_columns(lake, tmp_path, caplog):
    flights = f"{FLIGHT_HEADER},FLIGHT_NUMBER,DISTANCE,Gate.No\n"
    flights += '2015.0,1,1,AA,LAX,JFK,0,007,NA," a,b"\n'
    counts = bronze.ingest(lake, write_delivery(tmp_path, flights=flights))
    assert counts == {"flights": 1, "airlines": 1, "airports": 2}
    columns = ("year", "flight_number", "distance", "air_time", "`gate.no`")
    assert collect_sorted_rows(lake.bronze("flights").read(), *columns) == [
        (2015, "007", None, None, " a,b")
    ]
    assert f"flights.csv: ok, {len(flights)} bytes" in caplog.text


def test_ingest_writes_nothing_if_any_file_is_invalid(lake, tmp_path):
    with pytest.raises(DataQualityError, match="null_key"):
        bronze.ingest(
            lake, write_delivery(tmp_path, airlines="IATA_CODE,AIRLINE\nAA,\n")
        )
    assert not lake.storage.exists(lake.root)


@pytest.mark.parametrize(
    ("changes", "status"),
    [
        ({"flights": f"{FLIGHT_HEADER}\n2015,1,1.5,AA,LAX,JFK,0\n"}, "bad_type"),
        ({"flights": f"{FLIGHT_HEADER}\n2015,Jan,1,AA,LAX,JFK,0\n"}, "bad_type"),
        ({"airlines": "IATA_CODE,AIRLINE\n12,Alpha\n"}, "bad_type"),
        ({"flights": "YEAR,MONTH\n2015,1\n"}, "missing_column"),
        ({"flights": f"{FLIGHT_HEADER}\n"}, "no_rows"),
        ({"airports": ""}, "empty_file"),
        ({"airports": None}, "missing_file"),
    ],
)
def test_ingest_error_reports_failed_validation_rule(lake, tmp_path, changes, status):
    with pytest.raises(DataQualityError, match=status):
        bronze.ingest(lake, write_delivery(tmp_path, **changes))


def test_missing_source_column_fails_refresh_before_silver(lake, tmp_path):
    flights = (
        f"{FLIGHT_HEADER},DEPARTURE_DELAY,WEATHER_DELAY\n2015,1,1,AA,LAX,JFK,0,1,1\n"
    )
    with pytest.raises(
        DataQualityError, match=r"lacks the columns \['arrival_delay'\]"
    ):
        refresh.refresh(lake, write_delivery(tmp_path, flights=flights))
    assert not lake.silver(DAILY.name).exists()
    assert refresh.refresh(lake, write_delivery(tmp_path)).count() == 7


def test_interrupted_refresh_recovers_on_rerun(lake, tmp_path, monkeypatch):
    source = write_delivery(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(gold, "build", stop)
        refresh.refresh(lake, source)
    assert collect_sorted_rows(
        refresh.refresh(reopen_in_new_session(lake), source)
    ) == [
        ("bronze", "airlines", 1, None, None),
        ("bronze", "airports", 2, None, None),
        ("bronze", "flights", 3, 3, 1),
        ("gold", "vuelos_analitica", 3, 3, 1),
        ("silver", "flights_by_airport", 2, 3, 1),
        ("silver", "flights_daily", 2, 3, 1),
        ("silver", "flights_monthly", 2, 3, 1),
    ]


def test_layer_failure_skips_downstream_layers(lake, tmp_path):
    flights = f"{FLIGHT_HEADER},{DELAY_HEADER}\n2015,1,1,AA,LAX,JFK,\n"
    source = write_delivery(tmp_path, flights=flights)
    with pytest.raises(DataQualityError, match="1 rows of .* lack one of"):
        refresh.refresh(lake, source)
    assert lake.bronze("flights").exists()
    assert not lake.silver(DAILY.name).exists()
    assert not lake.gold(gold.GOLD_TABLE).exists()


def test_silver_rejects_empty_input_and_missing_columns(spark, lake):
    lake.bronze("flights").overwrite(make_flights(spark))
    with pytest.raises(DataQualityError, match="no rows"):
        silver.build(lake)
    lake.bronze("flights").overwrite(make_flights(spark, {}).drop("weather_delay"))
    with pytest.raises(DataQualityError, match="weather_delay"):
        silver.build(lake)


@pytest.fixture
def bronze_lake(spark, lake):
    lake.bronze("flights").overwrite(make_edge_case_flights(spark))
    lake.bronze("airlines").overwrite(make_airlines(spark, "AA"))
    lake.bronze("airports").overwrite(make_airports(spark, "LAX", "JFK"))
    return lake


def test_summary_supports_custom_grouping_keys_and_thresholds(bronze_lake):
    lenient = MONTHLY.totals | {"_on_time": "count_if(arrival_delay <= 40)"}
    yearly = replace(
        MONTHLY, name="yearly", keys=("year",), totals=lenient, partition_by="year"
    )
    assert silver.build(bronze_lake, [yearly, DAILY]) == {"yearly": 1, DAILY.name: 4}
    stored_rows = collect_sorted_rows(
        bronze_lake.silver("yearly").read(), "year", "on_time_pct"
    )
    assert_same_rows(stored_rows, [(2015, 600 / 9)])
    with pytest.raises(ValueError, match="must agree"):
        silver.build(bronze_lake, [yearly, MONTHLY])


def test_failed_gold_rebuild_preserves_existing_table(spark, bronze_lake):
    assert gold.build(bronze_lake) == gold.build(bronze_lake) == 9
    bronze_lake.bronze("flights").overwrite(make_flights(spark))
    with pytest.raises(DataQualityError, match="no rows"):
        gold.build(bronze_lake)
    assert gold.verify(bronze_lake) == 9


def test_silver_and_gold_count_rows_without_extra_scans(
    spark, bronze_lake, monkeypatch
):
    for action in ("count", "collect"):
        monkeypatch.setattr(
            type(spark.range(0)), action, lambda _: pytest.fail("a further scan")
        )
    counts = {"flights_daily": 4, "flights_monthly": 5, "flights_by_airport": 4}
    assert silver.build(bronze_lake) == counts
    assert gold.build(bronze_lake) == 9


def test_counts_include_duplicate_rows_and_null_keys(spark, bronze_lake):
    flights = make_flights(spark, {}, {"airline": None}, {"destination_airport": None})
    bronze_lake.bronze("flights").overwrite(union_by_name([flights, flights]))
    bronze_lake.bronze("airlines").overwrite(make_airlines(spark, "AA", "AA", None))
    assert gold.build(bronze_lake) == gold.verify(bronze_lake) == 10
    with pytest.raises(DataQualityError, match="^2 rows of .* lack one of"):
        silver.build(bronze_lake)
    assert not bronze_lake.silver(DAILY.name).exists()


def test_each_raw_record_is_either_accepted_or_quarantined(spark, bronze_lake):
    bronze.quarantine(
        bronze_lake, make_raw_flights(spark, {}, {"year": "FY15"}, {"year": " 2015"})
    )
    rows_by_table = {
        name: collect_sorted_rows(bronze_lake.bronze(name).read(), "record_id", "year")
        for name in (bronze.ACCEPTED_TABLE, bronze.QUARANTINE_TABLE)
    }
    assert list(rows_by_table.values()) == [[(1, "2015"), (3, " 2015")], [(2, "FY15")]]


def test_delivery_ingestion_is_atomic_idempotent_and_retryable(
    lake, tmp_path, monkeypatch
):
    write_delivery(tmp_path / "january")
    write_delivery(tmp_path / "february", airports=None)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append_batch", stop)
        deliveries.ingest_deliveries(lake, str(tmp_path))

    lake = reopen_in_new_session(lake)
    assert deliveries.ingest_deliveries(lake, str(tmp_path)) == ["january"]
    assert collect_sorted_rows(deliveries.summarize_deliveries(lake)) == [
        ("february", False, 0, 0, 0, 0),
        ("january", True, 3, 1, 2, 40),
    ]
    failures = lake.bronze(deliveries.LEDGER_TABLE).read().filter("status != 'ok'")
    assert collect_sorted_rows(failures, "file_name", "status") == [
        ("airports.csv", "missing_file")
    ]

    corrected_csv = f"{FLIGHT_HEADER},FOLDER\n2015,2,1,AA,A,B,0,blue\n"
    write_delivery(tmp_path / "february", flights=corrected_csv)
    assert deliveries.ingest_deliveries(lake, str(tmp_path)) == ["february"]
    assert deliveries.ingest_deliveries(lake, str(tmp_path)) == []
    stored_rows = collect_sorted_rows(
        lake.bronze("flights").read(), "folder", "source_folder"
    )
    assert stored_rows == [("february", "blue"), *[("january", None)] * 3]


def test_numeric_folder_names_are_preserved_as_strings(lake, tmp_path):
    write_delivery(tmp_path / "007")
    deliveries.ingest_deliveries(lake, str(tmp_path))
    write_delivery(tmp_path / "2015")
    lake = reopen_in_new_session(lake)
    deliveries.ingest_deliveries(lake, str(tmp_path))
    assert collect_sorted_rows(lake.bronze("airlines").read(), "folder") == [
        ("007",),
        ("2015",),
    ]


def test_appending_late_batches_to_bronze_is_idempotent(spark, bronze_lake, caplog):
    late_df = make_late_flights(
        spark, {"batch_no": 2}, {"diverted": 1}, {"record_id": 2, "diverted": 1}
    )
    initial_files = set(bronze_lake.bronze("flights").read().inputFiles())
    assert late_batches.append_to_bronze(bronze_lake, late_df) == [1, 2]
    assert (
        late_batches.append_to_bronze(reopen_in_new_session(bronze_lake), late_df) == []
    )
    bronze_df = bronze_lake.bronze("flights").read()
    expected = [(None, None)] * 9 + [(1, 1), (1, 1), (2, None)]
    assert collect_sorted_rows(bronze_df, "batch_no", "diverted") == expected
    assert initial_files < set(bronze_df.inputFiles())
    assert "12 rows after batch 2" in caplog.text


def test_partition_refresh_preserves_other_years_and_months(spark, bronze_lake, caplog):
    silver.build(bronze_lake)
    daily = bronze_lake.silver(DAILY.name)
    unaffected_files = {
        path for path in daily.read().inputFiles() if "month=2" not in path
    }
    late_df = make_late_flights(
        spark, {"year": 2014, "month": 2}, {"month": 4, "cancelled": None}
    )
    for _ in range(2):
        assert late_batches.refresh_daily(bronze_lake, late_df) == [2]
        after_january = daily.read().filter("month > 1")
        result = collect_sorted_rows(
            after_january, "year", "month", "total_flights", "refreshed"
        )
        assert result == [(2014, 2, 1, True), (2015, 2, 2, True), (2015, 4, 1, None)]
    assert unaffected_files < set(daily.read().inputFiles())
    assert "refused 1 late flights" in caplog.text


def test_incremental_merge_does_not_reprocess_history_or_merged_batches(
    spark, bronze_lake
):
    rows = [{"airline": None}, {"batch_no": 2, "airline": None}, {"batch_no": 2}]
    late_df = make_late_flights(spark, *rows)
    assert late_batches.merge_into_silver(
        bronze_lake, late_df.filter("batch_no = 1"), MONTHLY
    ) == [1]
    lake = reopen_in_new_session(bronze_lake)
    lake.bronze("flights").overwrite(make_flights(spark))
    assert late_batches.merge_into_silver(lake, late_df, MONTHLY) == [2]
    expected = MONTHLY.of(union_by_name([make_edge_case_flights(spark), late_df]))
    assert_same_rows(lake.silver(MONTHLY.name).read().collect(), expected.collect())


def test_merge_does_not_double_count_batches_already_in_bronze(spark, bronze_lake):
    late_df = make_late_flights(spark, {}, {"batch_no": 2})
    late_batches.append_to_bronze(bronze_lake, late_df.filter("batch_no = 1"))
    late_batches.merge_into_silver(bronze_lake, late_df, MONTHLY)
    assert collect_sorted_rows(
        bronze_lake.silver(MONTHLY.name).read(), "sum(total_flights)"
    ) == [(11,)]


def test_batch_with_missing_column_is_rejected_before_writing(spark, bronze_lake):
    with pytest.raises(DataQualityError, match="arrival_delay"):
        late_batches.apply_late_batches(
            bronze_lake, make_late_flights(spark, {}).drop("arrival_delay")
        )
    assert bronze_lake.bronze("flights").read().count() == 9


def test_resolves_unknown_codes_by_majority_vote_across_origin_and_destination(spark):
    legs = [
        ("1", "LAX", "JFK"),
        ("1", "lax", "tie"),
        ("2", "JFK", "LAX"),
        ("2", "SFO", "tie"),
        ("2", "jfk", "lax"),
        ("3", "new", "JFK"),
        (None, "lax", "jfk"),
    ]
    columns = ("flight_number", "origin_airport", "destination_airport")
    flights = make_flights(
        spark, *(dict(zip(columns, leg, strict=True)) for leg in legs)
    )
    airports = make_airports(spark, "LAX", "LAX", "JFK", "SFO")
    mapping = airport_codes.resolve_codes(flights, airports)
    assert collect_sorted_rows(mapping) == [("jfk", "JFK", 1, 1), ("lax", "LAX", 2, 2)]
    repaired = airport_codes.with_repaired_codes(flights, airports, mapping).filter(
        "record_id > 5"
    )
    result = collect_sorted_rows(
        repaired, "origin_airport", "origin_status", "destination_status"
    )
    assert result == [("LAX", "repaired", "repaired"), ("new", "unknown", "listed")]
