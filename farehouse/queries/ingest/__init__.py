"""Ingestion jobs, each run against an empty bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.months import RUN_MONTH_COLUMNS
from farehouse.lake import Lake
from farehouse.lake.tables import open_raw_source, open_raw_tables
from farehouse.operators.runs import explode_backfill_requests
from farehouse.operators.schedule import DAILY_SCHEDULE, Schedule
from farehouse.plans import ingest, medallion
from farehouse.schemas import RUN_LOG
from farehouse.sources.monthly_files import open_source


def ingest_month(
    spark: SparkSession,
    folder: str,
    year: str = "2026",
    month: str = "02",
    day: str = "01",
) -> DataFrame:
    """Ingest one month unless the run log shows it as loaded, and return the run's outcome."""
    lake = Lake.scratch(spark, history=open_raw_tables(spark, folder).path("run_log"))
    return ingest.ingest_month(lake, open_source(spark, folder), year, month, day)


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all requested months, skipping those that the run log shows as loaded."""
    tables = open_raw_tables(spark, folder)
    lake = Lake.scratch(spark, history=tables.path("run_log"))
    months = explode_backfill_requests(tables.read("backfill_requests"))
    outcomes = ingest.backfill(lake, open_source(spark, folder), months)
    return outcomes.select(*RUN_MONTH_COLUMNS, "status", "rows_landed")


def scheduled_daily_ingest(
    spark: SparkSession, folder: str, schedule: Schedule = DAILY_SCHEDULE
) -> DataFrame:
    """Catch up the daily schedule from its start date, ingesting each month once."""
    return ingest.catch_up(
        Lake.scratch(spark), open_raw_source(spark, folder), schedule
    )


def run_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a batch of start and end events into the stored run log, and read the log back."""
    tables = open_raw_tables(spark, folder)
    run_log = Lake.scratch(spark, history=tables.path("run_log")).run_log
    run_log.merge(tables.read("run_calls"))
    return run_log.read().select(*RUN_LOG.names)


def medallion_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build bronze, silver and gold from the source files, and reconcile monthly row counts."""
    source = open_raw_tables(spark, folder).folder
    return medallion.build_lake(spark, source, str(Lake.scratch(spark).root))
