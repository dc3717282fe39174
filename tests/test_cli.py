"""CLI tests. Each command starts with an empty catalog and the previous command's lake."""

import uuid

import pytest

from aerolake.catalogue import REPORTS, read_bronze_flights
from aerolake.cli import main
from aerolake.definitions import list_sql_queries, get_sql_definition
from aerolake.reports import queries
from aerolake.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    data_folder,
    reopen_in_new_session,
    make_late_flights,
    collect_sorted_rows,
    write_delivery,
)


def run(root, *args):
    prefix = f"command_{uuid.uuid4().hex[:8]}"
    return main([*map(str, args), "--lake", str(root / "lake"), "--prefix", prefix])


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("commands")
    assert run(root, "bronze", "--source", write_delivery(root / "source")) == 0
    assert run(root, "silver") == run(root, "gold") == 0
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_lake_built_from_csv(built, name):
    assert run(built, "report", name) == 0


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("generated")
    lake = reopen_in_new_session(Lake(spark, str(root / "lake")))
    for name in ("flights", "airlines", "airports"):
        lake.bronze(name).attach(f"{data_folder('sf0.001')}/{name}.parquet")
    assert run(root, "silver") == run(root, "gold") == 0
    return root


@pytest.mark.parametrize("name", sorted(REPORTS.keys() & list_sql_queries(queries)))
def test_saved_reports_match_sql_definitions(spark, generated, name):
    assert run(generated, "report", name, "--output", generated / name) == 0
    report_df = spark.read.parquet(str(generated / name))
    assert_matches_sql(
        report_df, get_sql_definition(queries, name), data_folder("sf0.001")
    )


def test_flights_without_ids_get_surrogate_keys_in_file_order(spark, built):
    flights = read_bronze_flights(
        reopen_in_new_session(Lake(spark, str(built / "lake")))
    )
    ids, months = zip(*collect_sorted_rows(flights, "record_id", "month"), strict=True)
    assert (len(set(ids)), months) == (3, (1, 1, 2))


def test_deliveries_and_late_batches_are_ingested_into_bronze(spark, tmp_path):
    source = write_delivery(tmp_path / "drops" / "january")
    assert run(tmp_path / "many", "deliveries", "--source", tmp_path / "drops") == 0
    make_late_flights(spark, {}).write.parquet(str(tmp_path / "late"))
    assert run(tmp_path / "one", "bronze", "--source", source) == 0
    assert run(tmp_path / "one", "append", tmp_path / "late") == 0
    for name, expected_count in {"many": 3, "one": 4}.items():
        lake = reopen_in_new_session(Lake(spark, str(tmp_path / name / "lake")))
        assert lake.bronze("flights").read().count() == expected_count


def test_catchup_loads_late_flights_and_repair_fixes_airport_codes(spark, tmp_path):
    assert (
        run(tmp_path, "refresh", "--source", write_delivery(tmp_path / "source")) == 0
    )
    rows = ({"flight_number": "7", "origin_airport": code} for code in ("LAX", "lax"))
    make_late_flights(spark, *rows).write.parquet(str(tmp_path / "late"))
    assert (
        run(tmp_path, "catchup", tmp_path / "late", "--output", tmp_path / "counts")
        == 0
    )
    january_df = spark.read.parquet(str(tmp_path / "counts")).filter("month = 1")
    assert collect_sorted_rows(january_df, "total_flights") == [(4,)] * 4
    assert run(tmp_path, "repair", "--output", tmp_path / "codes") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "codes"))) == [
        ("lax", "LAX", 1, 1)
    ]


@pytest.mark.usefixtures("spark")
def test_invalid_or_missing_input_exits_with_status_one(tmp_path, caplog):
    assert (
        run(tmp_path, "refresh", "--source", write_delivery(tmp_path, airports=None))
        == 1
    )
    assert run(tmp_path, "gold") == 1
    assert "missing_file" in caplog.text
    assert "has not been built" in caplog.text
