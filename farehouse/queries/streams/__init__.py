"""Streaming queries. Each processes all available input, then reads back its output table."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.aggregates import row_count
from farehouse.functions.months import RUN_MONTH_COLUMNS
from farehouse.lake import Lake
from farehouse.lake.tables import open_tables, open_raw_tables
from farehouse.operators.cleaning import flag_counts
from farehouse.operators.editions import EDITION_KEY, as_first_edition
from farehouse.sources.monthly_files import open_source
from farehouse.streaming import landing, run_log, silver, totals


def stream_bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest monthly files as they arrive, skipping the months that the run log shows as loaded."""
    lake = Lake.scratch(spark, history=open_raw_tables(spark, folder).path("run_log"))
    landing.start_landing_stream(lake, open_source(spark, folder)).awaitTermination()
    return landing.landing_report(lake)


def stream_silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the silver table as files land in bronze."""
    lake = Lake.scratch(spark)
    silver.start_silver_stream(lake, open_tables(spark, folder)).awaitTermination()
    return lake.silver.read().drop("published_at")


def stream_reissued_months(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite silver months with their republished editions, and return counts per edition."""
    lake = Lake.scratch(spark)
    tables = open_raw_tables(spark, folder)
    lake.silver.replace_files(as_first_edition(tables.trips))
    silver.start_reissue_stream(lake, tables).awaitTermination()
    counts = (
        lake.silver.read()
        .groupBy(*EDITION_KEY)
        .agg(row_count("trip_count"), *flag_counts())
    )
    return counts.drop("unknown_passenger")


def stream_daily_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate clean trips and revenue in daily windows from 06:00, never dropping late data."""
    return _run_totals_stream(
        totals.daily_windows(open_tables(spark, folder).trip_stream())
    )


def stream_gold_zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain labelled monthly totals per pickup zone as trips arrive."""
    tables = open_tables(spark, folder)
    return _run_totals_stream(totals.zone_months(tables.trip_stream(), tables.zones))


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on any file and vendor combination with more than 10% invalid rows."""
    return _run_totals_stream(
        totals.quality_monitor(open_tables(spark, folder).trip_stream())
    )


def stream_run_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert run events into the run log, handling duplicate and out-of-order events.

    New ``log_id`` values depend on arrival order, so rows are identified by their origin instead.
    """
    tables = open_raw_tables(spark, folder)
    lake = Lake.scratch(spark, history=tables.path("run_log"))
    run_log.start_run_log_stream(lake, tables.stream("run_calls")).awaitTermination()
    return lake.run_log.read().selectExpr(
        "IF(call_id IS NULL, 'log', 'call') AS origin",
        "coalesce(call_id, log_id) AS origin_id",
        "run_id",
        *RUN_MONTH_COLUMNS,
        "status",
        "files_written",
        "bytes_written",
        "start_time",
        "end_time",
        "error_message",
    )


def _run_totals_stream(aggregate: totals.StreamingAggregate) -> DataFrame:
    lake = Lake.scratch(aggregate.trips.arrivals.sparkSession)
    aggregate.start(lake).awaitTermination()
    return aggregate.stored(lake)
