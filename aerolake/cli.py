"""Build and query a lake of flight data.

Cluster settings come from spark-submit or spark-defaults.conf. A command exits with status 1 if
its input breaks a rule or has not been built yet.
"""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aerolake.catalogue import REPORTS, read_bronze_flights
from aerolake.errors import DataQualityError
from aerolake.forecasting.demand import forecast_total_demand, total_demand_outlook
from aerolake.forecasting.series import Schedule
from aerolake.plans import (
    airport_codes,
    bronze,
    deliveries,
    gold,
    late_batches,
    refresh,
    relational,
    silver,
)
from aerolake.regression.scoring import MODEL_TABLE, fit_on_gold, store_model
from aerolake.reports.departures import first_departures
from aerolake.reports.relational import QUESTIONS, RelationalReports
from aerolake.schemas import FLIGHTS, LATE_FLIGHTS, RAW_FLIGHTS
from aerolake.sources.database import Database
from aerolake.sources.lake import Lake
from aerolake.streaming import jobs
from aerolake.streaming.feed import read_parquet_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Each streaming job, with the schema of the files that it takes.
STREAMS = {
    "bronze": (jobs.ingest_bronze, RAW_FLIGHTS),
    "distinct": (jobs.drop_resent, LATE_FLIGHTS),
    "daily": (jobs.maintain_daily, FLIGHTS.schema),
    "hourly": (jobs.maintain_hourly, FLIGHTS.schema),
    "worst-arrivals": (jobs.track_worst_arrivals, FLIGHTS.schema),
    "airports": (jobs.upsert_airports, LATE_FLIGHTS),
    "gold": (jobs.enrich_gold, LATE_FLIGHTS),
    "scores": (jobs.score_delays, LATE_FLIGHTS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "report" and args.url and args.name not in QUESTIONS:
        parser.error(f"with --url, choose one of {', '.join(QUESTIONS)}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aerolake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"aerolake {args.command}")
    spark = builder.config("spark.ui.enabled", args.ui).getOrCreate()
    try:
        result = args.run(Lake(spark, args.lake, args.prefix), args)
    except (DataQualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    return 0


def _bronze(lake: Lake, args: Arguments) -> None:
    """land the three CSV files of a folder as Bronze"""
    bronze.ingest(lake, args.source, args.multiline)


def _deliveries(lake: Lake, args: Arguments) -> DataFrame:
    """land every new, sound delivery folder under a root in Bronze"""
    deliveries.ingest_deliveries(lake, args.source, args.multiline)
    return deliveries.summarize_deliveries(lake).orderBy("folder")


def _append(lake: Lake, args: Arguments) -> None:
    """append the new batches of a Parquet table of late flights to Bronze"""
    late_batches.append_to_bronze(lake, lake.spark.read.parquet(args.late_flights))


def _catchup(lake: Lake, args: Arguments) -> DataFrame:
    """carry the new batches of a Parquet table of late flights through all three layers"""
    late_batches.apply_late_batches(lake, lake.spark.read.parquet(args.late_flights))
    return refresh.reconcile_by_month(lake).orderBy("month", "table_name")


def _repair(lake: Lake, _args: Arguments) -> DataFrame:
    """work out what unknown airport codes stand for, and store the repaired flights"""
    airport_codes.repair(lake)
    return lake.silver(airport_codes.REPAIRS_TABLE).read()


def _silver(lake: Lake, _args: Arguments) -> None:
    """build the three Silver tables from Bronze"""
    silver.build(lake)


def _gold(lake: Lake, _args: Arguments) -> None:
    """rebuild and verify the Gold table from Bronze"""
    gold.build(lake)


def _refresh(lake: Lake, args: Arguments) -> DataFrame:
    """run bronze, silver and gold, and reconcile the layers"""
    return refresh.refresh(lake, args.source, args.multiline)


def _relational(lake: Lake, args: Arguments) -> None:
    """load the three CSV files into a database; refused rows are kept in the lake"""
    options = ("max_flights", "multiline", "by_record_id", "omit_confused_keys")
    chosen = {name: getattr(args, name) for name in options}
    relational.load(_database(lake, args), args.source, lake, **chosen)


def _report(lake: Lake, args: Arguments) -> DataFrame:
    """answer a standard question from the lake, or from the relational copy"""
    if args.url:
        return getattr(RelationalReports(_database(lake, args)), args.name)()
    return REPORTS[args.name](lake)


def _departures(lake: Lake, args: Arguments) -> DataFrame:
    """list the first five departures from one airport on one day"""
    if args.url:
        return RelationalReports(_database(lake, args)).first_departures(
            args.airport, args.date
        )
    return first_departures(read_bronze_flights(lake), args.airport, args.date)


def _sql(lake: Lake, args: Arguments) -> DataFrame:
    """run Spark SQL over the lake's tables, such as flights_silver.flights_monthly"""
    return lake.sql(args.query)


def _regression(lake: Lake, _args: Arguments) -> DataFrame:
    """fit the delay model on Gold, and store it for scoring"""
    store_model(lake, fit_on_gold(lake))
    return lake.gold(MODEL_TABLE).read()


def _forecast(lake: Lake, args: Arguments) -> DataFrame:
    """forecast total monthly flights from Silver, and score the models"""
    schedule = Schedule(args.train_end, args.test_months, args.future_months)
    if args.history:
        return total_demand_outlook(lake, schedule).orderBy("ds")
    return forecast_total_demand(lake, schedule).orderBy("model", "ds")


def _stream(lake: Lake, args: Arguments) -> None:
    """keep a table current from a folder that Parquet files arrive in"""
    job, schema = STREAMS[args.name]
    job(
        lake, read_parquet_stream(lake.spark, args.feed, schema), args.every
    ).awaitTermination()


def _database(lake: Lake, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(lake.spark, args.url, properties)


def _add_database_arguments(
    command: argparse.ArgumentParser, required: bool = False
) -> None:
    command.add_argument(
        "--url", required=required, help="the JDBC URL of the relational copy"
    )
    command.add_argument(
        "--properties", type=Path, help="a JSON file with user and password"
    )


def _month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    reads_csv = argparse.ArgumentParser(add_help=False)
    reads_csv.add_argument("--source", required=True, help="the folder to read")
    reads_csv.add_argument(
        "--multiline", action="store_true", help="allow line breaks in cells"
    )

    has_result = argparse.ArgumentParser(add_help=False)
    has_result.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    has_result.add_argument(
        "--rows", type=int, default=50, help="else, how many rows to show"
    )

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, parents=parents
        )
        command.add_argument("--lake", required=True, help="the lake's root folder")
        command.add_argument(
            "--prefix", default="flights", help="the start of its database names"
        )
        command.add_argument(
            "--ui", action="store_true", help="serve Spark's web page meanwhile"
        )
        command.set_defaults(run=run)
        return command

    add(_bronze, reads_csv)
    add(_deliveries, reads_csv, has_result)
    add(_append).add_argument("late_flights")
    add(_catchup, has_result).add_argument("late_flights")
    add(_repair, has_result)
    add(_silver)
    add(_gold)
    add(_refresh, reads_csv, has_result)

    command = add(_relational, reads_csv)
    _add_database_arguments(command, required=True)
    command.add_argument(
        "--max-flights", type=int, help="load only the first so many flights"
    )
    command.add_argument(
        "--by-record-id", action="store_true", help="order by id, not by line"
    )
    command.add_argument(
        "--omit-confused-keys",
        action="store_true",
        help="if the database confuses two codes",
    )

    command = add(_departures, has_result)
    _add_database_arguments(command)
    command.add_argument("airport")
    command.add_argument("date", type=datetime.date.fromisoformat, metavar="YYYY-MM-DD")

    command = add(_report, has_result)
    _add_database_arguments(command)
    command.add_argument("name", choices=REPORTS)

    add(_sql, has_result).add_argument("query")
    add(_regression, has_result)

    command = add(_forecast, has_result)
    command.add_argument("--train-end", required=True, type=_month, metavar="YYYY-MM")
    command.add_argument("--test-months", type=int, default=Schedule.test_months)
    command.add_argument("--future-months", type=int, default=Schedule.future_months)
    command.add_argument(
        "--history", action="store_true", help="one row per month, past ones too"
    )

    command = add(_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--feed", required=True, help="the folder that files arrive in"
    )
    command.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    return parser
