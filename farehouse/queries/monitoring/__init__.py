"""Monitoring queries for load status and ingestion job health."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.lake.tables import open_tables
from farehouse.operators.runs import get_current_run_state
from farehouse.operators.schedule import DAILY_SCHEDULE, generate_months
from farehouse.reports import loads, runs


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the pending months of each backfill request, without loading them."""
    tables = open_tables(spark, folder)
    return loads.backfill_plan(tables.read("backfill_requests"), tables.run_log)


def repeated_month_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report months that were loaded successfully more than once, and the bytes wasted."""
    return loads.repeated_loads(open_tables(spark, folder).run_log)


def run_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the current state of each run using only its start and end events."""
    return get_current_run_state(open_tables(spark, folder).read("run_calls"))


def run_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful, failed and unfinished runs per day and job."""
    return runs.daily_health(open_tables(spark, folder).run_log)


def stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs still marked as running after every retry would have timed out."""
    return runs.stuck_runs(open_tables(spark, folder).run_log)


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that started while another run was writing the same month."""
    return runs.overlapping_runs(open_tables(spark, folder).run_log)


def run_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most common causes of failed runs, grouped by error message pattern."""
    return runs.failure_reasons(open_tables(spark, folder).run_log)


def failure_recovery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Find the next successful load of the same month after each failed run."""
    return runs.recovery_times(open_tables(spark, folder).run_log)


def run_call_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs with inconsistent start and end events."""
    tables = open_tables(spark, folder)
    return runs.call_anomalies(tables.read("run_calls"), tables.run_log)


def month_load_check(
    spark: SparkSession, folder: str, first_year: int = 2024, last_year: int = 2026
) -> DataFrame:
    """Report whether each month is loaded. This is the check that makes ingestion idempotent."""
    months = generate_months(spark, first_year, last_year)
    return loads.load_check(months, open_tables(spark, folder).run_log)


def month_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure data freshness as the delay until each month's first successful load."""
    return loads.load_latency(open_tables(spark, folder).run_log)


def schedule_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the daily schedule's windows, to find those that were missed or never succeeded."""
    return loads.window_coverage(open_tables(spark, folder).run_log, DAILY_SCHEDULE)


def run_log_lake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the run log against bronze for false successes, unlogged loads and corrupt files."""
    tables = open_tables(spark, folder)
    return loads.lake_audit(
        tables.run_log, tables.read("lake_files"), tables.one_file_per_month
    )
