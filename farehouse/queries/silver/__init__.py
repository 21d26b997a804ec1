"""Queries on the silver layer and the impact of its cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.lake.tables import open_bronze, open_tables
from farehouse.lake.views import SILVER_TRIPS, Views
from farehouse.operators.cleaning import SILVER_COLUMNS, to_silver
from farehouse.reports import quality, verification


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver over all bronze partitions: every trip, with casts, defaults and flags."""
    views = Views(spark)
    rules = open_tables(spark, folder).rules()
    views.publish_silver(open_bronze(spark, folder).select_sql(), rules)
    return views.read(SILVER_TRIPS).select(*SILVER_COLUMNS)


def silver_verification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published silver layer's quality flags, and verify that cleaning was applied."""
    views = Views(spark)
    tables = open_tables(spark, folder)
    views.publish_silver(tables.bronze_sql(), tables.rules())
    return verification.verify_silver(views.read(SILVER_TRIPS))


def silver_preview(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return ``count`` arbitrary silver rows to preview columns, types and flags."""
    return to_silver(open_tables(spark, folder).trips).limit(count)


def silver_quality_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip count, mean fare and mean distance by validity and outlier status."""
    return quality.quality_breakdown(open_tables(spark, folder).trips)


def silver_file_year_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid trips per file, legacy or current, under each of the two pickup year rules."""
    return quality.file_year_validity(open_tables(spark, folder).all_trips())


def cleaning_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows affected by each cleaning rule, per file."""
    return quality.rule_counts(open_tables(spark, folder).trips)


def flagged_trip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return every trip excluded from gold, with all the rules it violates."""
    return quality.flagged_reasons(open_tables(spark, folder).trips)


def monthly_quality_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report flagged trip rates per file, with an alert when the invalid rate spikes."""
    return quality.quality_drift(open_tables(spark, folder).trips)


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare meter vendors by volume, data quality and revenue from clean trips."""
    return quality.vendor_scorecard(open_tables(spark, folder).trips)


def outlier_limits_by_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Derive outlier thresholds from the data, to cross-check the fixed ones."""
    return quality.outlier_limits(open_tables(spark, folder).trips)


def stratified_trip_sample(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible 1% sample of silver trips, stratified by file and quality class."""
    return quality.inspection_sample(open_tables(spark, folder).trips, seed=seed)
