"""Run the lake jobs against a directory of Parquet tables.

Each function runs its job in a temporary lake, using the directory's tables as Bronze, and returns
the job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.sql import text_literal
from aerolake.operators.stacking import union_by_name
from aerolake.operators.summaries import BY_AIRPORT, DAILY, MONTHLY, SummarySpec
from aerolake.plans import airport_codes, bronze, gold, late_batches, refresh, silver
from aerolake.session import run_concurrently
from aerolake.sources.lake import Lake
from aerolake.sources.tables import read_table, table_path


def create_temp_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a temporary lake with the given tables attached as Bronze, without copying them."""
    lake = Lake.temporary(spark)
    for name in table_names:
        lake.bronze(name).attach(table_path(data_dir, name))
    return lake


def publish_and_read_summary(
    spark: SparkSession, data_dir: str, summary: SummarySpec
) -> DataFrame:
    """Publish one Silver summary of the flights in ``data_dir`` and read it back by name."""
    lake = Lake.temporary(spark)
    silver.publish(lake, summary, summary.of(read_table(spark, data_dir, "flights")))
    return lake.silver(summary.name).read()


def flights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table of flights, delays and cancellations per day."""
    return publish_and_read_summary(spark, data_dir, DAILY).selectExpr(*DAILY.columns)


def flights_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table of flight volume and on-time performance per month and airline."""
    return publish_and_read_summary(spark, data_dir, MONTHLY)


def flights_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table of departures, delays and weather delay share per origin airport."""
    return publish_and_read_summary(spark, data_dir, BY_AIRPORT)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three Silver tables in one scan; return their union, labelled by ``table_name``."""
    lake = create_temp_lake(spark, data_dir, "flights")
    silver.build(lake)
    combined_df = union_by_name(
        lake.silver(summary.name)
        .read()
        .selectExpr(f"{text_literal(summary.name)} AS table_name", "*")
        .withColumnRenamed("total_departures", "total_flights")
        for summary in silver.SUMMARIES
    )
    keys = ["table_name", "year", "month", "day", "airline", "origin_airport"]
    return combined_df.selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Gold table of flights enriched with airline and airport names."""
    lake = create_temp_lake(spark, data_dir, "flights", "airlines", "airports")
    gold.build(lake)
    return lake.gold(gold.GOLD_TABLE).read()


def daily_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after overwriting the month partitions affected by late flights."""
    lake = create_temp_lake(spark, data_dir, "flights")
    silver.publish(lake, DAILY, DAILY.of(lake.bronze("flights").read()))
    late_batches.refresh_daily(lake, read_table(spark, data_dir, "late_flights"))
    daily_df = lake.silver(DAILY.name).read()
    is_refreshed = "refreshed IS TRUE" if "refreshed" in daily_df.columns else "false"
    return daily_df.selectExpr(*DAILY.columns, f"{is_refreshed} AS refreshed")


def merge_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table after merging each late batch into it."""
    lake = create_temp_lake(spark, data_dir, "flights")
    late_batches.merge_into_silver(
        lake, read_table(spark, data_dir, "late_flights"), MONTHLY
    )
    return lake.silver(MONTHLY.name).read()


def lake_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, apply the late batches, and return each layer's counts per month."""
    lake = create_temp_lake(spark, data_dir, "airlines", "airports")
    lake.bronze("flights").overwrite(read_table(spark, data_dir, "flights"))
    run_concurrently(spark, lambda layer: layer.build(lake), (silver, gold))
    late_batches.apply_late_batches(lake, read_table(spark, data_dir, "late_flights"))
    return refresh.reconcile_by_month(lake)


def repair_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's airports, with unknown codes replaced where their meaning is clear."""
    lake = create_temp_lake(spark, data_dir, "flights", "airports")
    airport_codes.repair(lake)
    endpoint_columns = (
        "origin_airport",
        "origin_status",
        "destination_airport",
        "destination_status",
    )
    return (
        lake.silver(airport_codes.REPAIRED_TABLE)
        .read()
        .select("record_id", *endpoint_columns)
    )
