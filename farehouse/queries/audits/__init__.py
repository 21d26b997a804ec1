"""Trip file audits, and analysis of how reissues and cleaning rules affect gold."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.lake.tables import open_tables
from farehouse.reports import audits, impact


def pickup_month_spill(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with a pickup outside their file's month: late uploads and clock errors."""
    return audits.month_spill(open_tables(spark, folder).trips)


def daily_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with unusually low or high trip volume, to detect incomplete files."""
    return audits.volume_alerts(open_tables(spark, folder).trips)


def duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate trips within a file or across files."""
    return audits.find_duplicate_rows(open_tables(spark, folder).trips)


def fare_reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match negative fares to the trips they reverse, and report the reversed amounts."""
    return audits.fare_reversals(open_tables(spark, folder).trips)


def total_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per file and vendor."""
    return audits.total_reconciliation(open_tables(spark, folder).trips)


def reissued_month_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row-level diff that reloading a republished file would produce."""
    tables = open_tables(spark, folder)
    return audits.reissue_diff(tables.trips, tables.read("trip_reissues"))


def reissue_gold_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how applying the reissues would change each month's clean trips and revenue."""
    tables = open_tables(spark, folder)
    return impact.reissue_impact(tables.trips, tables.read("trip_reissues"))


def silver_to_gold_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trips and revenue that each rule excludes from gold, per file."""
    return impact.gold_bridge(open_tables(spark, folder).trips)


def outlier_limit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Report how tighter or looser distance and fare thresholds would affect gold."""
    return impact.limit_sensitivity(open_tables(spark, folder).trips)


def airport_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report airport pickups missing the airport fee, and fees charged on non-airport pickups."""
    tables = open_tables(spark, folder)
    return audits.airport_fee_audit(tables.trips, tables.zones)
