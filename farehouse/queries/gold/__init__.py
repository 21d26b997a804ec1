"""Gold layer queries: the star schema, its views and its materialized tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.lake import Lake
from farehouse.lake.tables import open_tables, open_raw_source
from farehouse.lake.views import BRONZE_ZONES, DIMENSION_VIEWS, SILVER_TRIPS, Views
from farehouse.operators import star
from farehouse.operators.cleaning import clean_trips, filter_clean, to_silver
from farehouse.operators.dimensions import LOCATION, all_dimensions, dim_location
from farehouse.operators.frames import create_local_df
from farehouse.plans.daily_summary import DailySummary
from farehouse.plans.dashboard import refresh_dashboard
from farehouse.plans.fact_table import build_fact_table
from farehouse.reports.verification import first_locations, verify_dimensions


def gold_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four dimensions, loading zones from their CSV file, and list all members."""
    views = _publish_dimension_views(spark, folder)
    # Also list the IDs that overflow the published dimension's key type.
    zones = dim_location(views.read(BRONZE_ZONES))
    return verify_dimensions(views.dimensions() | {LOCATION: zones})


def gold_first_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published location dimension's first ten members, in order, and its row count."""
    return first_locations(
        _publish_dimension_views(spark, folder).dimensions()[LOCATION]
    )


def gold_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, non-outlier silver trips."""
    return to_silver(filter_clean(open_tables(spark, folder).trips))


def gold_labelled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Replace codes with labels in clean trips, after checking the joins preserve the row count."""
    tables = open_tables(spark, folder)
    trips = clean_trips(tables.trips)
    dimensions = all_dimensions(tables.zones)
    star.check_join_cardinality(trips, dimensions)
    return star.denormalize_trips(trips, dimensions)


def gold_labelled_preview(
    spark: SparkSession, folder: str, count: int = 100
) -> DataFrame:
    """Return ``count`` arbitrary labelled trips to spot-check the dimension joins."""
    tables = open_tables(spark, folder)
    return star.denormalize_trips(
        clean_trips(tables.trips), all_dimensions(tables.zones)
    ).limit(count)


def gold_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trip fact table, mapping unmatched codes to Unknown, and read it back."""
    tables = open_tables(spark, folder)
    return build_fact_table(Lake.scratch(spark), tables.trips, tables.zones)


def dimension_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes and location IDs in clean trips that have no matching dimension row."""
    tables = open_tables(spark, folder)
    return star.find_unmatched_keys(
        clean_trips(tables.trips), all_dimensions(tables.zones)
    )


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily summary, refresh the days affected by republished files, and read it back."""
    tables = open_tables(spark, folder)
    summary = DailySummary(Lake.scratch(spark))
    summary.rebuild(tables.trips)
    summary.refresh(tables.read("trip_reissues"))
    return summary.read()


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard's fact and dimension extracts, and return a summary of each."""
    tables = open_tables(spark, folder)
    return refresh_dashboard(Lake.scratch(spark), tables.trips, tables.zones)


def _publish_dimension_views(spark: SparkSession, folder: str) -> Views:
    zone_file = Lake.scratch(spark).zone_file.land(
        open_tables(spark, folder).read("zone_lookup")
    )
    views = Views(spark)
    views.publish_dimensions(zone_file)
    return views
