"""Data profiling queries on raw trips, used to derive the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.months import Month
from farehouse.lake.tables import open_tables
from farehouse.reports import profiling, rule_discovery


def bronze_profile_report(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Profile volume, nulls, bad patterns and ranges per file, optionally for one ``YYYY-MM``."""
    tables = open_tables(spark, folder)
    return profiling.file_profile(
        tables.trips_as_stored(Month.parse(month) if month else None)
    )


def bronze_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file's columns and types with the expected schema."""
    return profiling.schema_report(spark, open_tables(spark, folder).trip_paths())


def bronze_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per file and column."""
    return profiling.null_profile(open_tables(spark, folder).trips)


def bronze_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, mean and spread of every raw measure, to detect impossible values."""
    return profiling.range_profile(open_tables(spark, folder).trips)


def null_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns are null together, by vendor and payment type."""
    return profiling.null_patterns(open_tables(spark, folder).trips)


def fare_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the joint distribution of raw fare and distance, including out-of-range values."""
    return profiling.fare_distance_histogram(open_tables(spark, folder).trips)


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of raw distance, fare, tip and total."""
    return profiling.column_quantiles(open_tables(spark, folder).trips)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct count of every column, per file and overall."""
    return profiling.distinct_profile(open_tables(spark, folder).trips)


def cleaning_rule_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer defaults, validity rules and outlier thresholds, and report their impact."""
    return rule_discovery.evaluate_rule_proposals(open_tables(spark, folder).trips)
