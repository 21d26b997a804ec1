"""Queries that load monthly files into an empty bronze layer and read them back."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.months import FILE_MONTH_COLUMNS, Month
from farehouse.lake import Lake
from farehouse.lake.tables import (
    LakeTables,
    open_bronze,
    open_tables,
    open_raw_source,
    open_raw_tables,
)
from farehouse.operators.filing import filed_rows
from farehouse.plans.reissues import apply_reissues
from farehouse.schemas import TRIP_COLUMNS, TRIP_RECORDS


def bronze_preview(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return ``count`` arbitrary raw rows to preview the columns of the monthly files."""
    return open_tables(spark, folder).trips.limit(count)


def bronze_month_scan(
    spark: SparkSession, folder: str, year: str = "2024", month: str = "01"
) -> DataFrame:
    """Read one month's partition from a fully loaded bronze layer, without scanning the others."""
    return (
        open_bronze(spark, folder)
        .read([Month(year, month)])
        .select(*TRIP_COLUMNS, *FILE_MONTH_COLUMNS)
    )


def bronze_schema_drift_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write files with current and legacy schemas under one root, and read them as one table."""
    tables = open_tables(spark, folder)
    if isinstance(tables, LakeTables):
        return tables.trips
    bronze = Lake.scratch(spark).bronze
    for path in tables.trip_paths():
        bronze.add(filed_rows(spark.read.parquet(path)))
    return bronze.read().select(*TRIP_RECORDS.names)
