"""End-to-end pipeline from source files to labelled gold trips, with row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from farehouse.errors import require
from farehouse.functions.aggregates import count_where, row_count, sum_columns
from farehouse.functions.months import FILE_MONTH_COLUMNS, Month
from farehouse.functions.predicates import all_not_null_sql
from farehouse.lake import Lake
from farehouse.lake.views import DIMENSION_VIEWS, LABELLED_TRIPS, SILVER_TRIPS, Views
from farehouse.operators.cleaning import IS_CLEAN_TRIP
from farehouse.operators.dimensions import LOCATION
from farehouse.operators.frames import create_local_df, union_all
from farehouse.operators.runs import FAILED
from farehouse.operators.star import ROUTE_KEYS, resolve_dimension_keys
from farehouse.plans.copying import RETRY, RetryPolicy
from farehouse.plans.ingest import load_months, build_month_requests
from farehouse.plans.layers import require_reconciled
from farehouse.sources.monthly_files import open_source

_COUNT_COLUMNS = [
    "source_rows",
    "bronze_rows",
    "silver_rows",
    "excluded_rows",
    "gold_rows",
    "gold_zoned_rows",
]

# A month that was reissued after ingestion no longer matches its original source file.
_RECONCILIATION_SQL = (
    "(bronze_rows = source_rows OR reissued_rows > 0) "
    "AND silver_rows = bronze_rows AND gold_rows + excluded_rows = silver_rows"
)


def build_lake(
    spark: SparkSession,
    source_location: str,
    lake_location: str,
    prefix: str = "",
    persistent: bool = False,
    retry: RetryPolicy = RETRY,
) -> DataFrame:
    """Load missing months, publish all views, and return row counts per month and layer.

    Raises ``CheckFailed`` if the row counts don't reconcile. ``prefix`` is the source file name
    prefix, and ``persistent`` registers the views in the catalog. The source is read twice: once
    to count its rows, and once to copy them.
    """
    lake = Lake(spark, lake_location)
    views = Views(spark, persistent)
    source = open_source(spark, source_location, prefix)
    source_counts = source.sizes()

    requests = build_month_requests(lake, sorted(source_counts))
    loads = load_months(
        lake, source, requests, "backfill", retry, source_counts
    ).collect()
    failures = [load for load in loads if load.status == FAILED]
    require(not failures, f"a month could not be loaded: {failures[:1]}")
    lake.zone_file.land(source.zone_lookup())
    publish_views(lake, views)

    loaded_counts = {
        Month(load.p_year, load.p_month): load.rows_landed for load in loads
    }
    report = require_reconciled(
        _count_layer_rows(lake, views, source_counts, loaded_counts),
        _RECONCILIATION_SQL,
    )
    return report.select(*FILE_MONTH_COLUMNS, *_COUNT_COLUMNS, "gold_revenue")


def publish_views(lake: Lake, views: Views) -> None:
    """Create the silver, dimension and gold trip views over ``lake``, using its cleaning rules."""
    rules = lake.limits().rules
    views.publish_silver(lake.bronze.select_sql(), rules)
    views.publish_dimensions(lake.zone_file.current().folder)
    views.publish_gold_trips(rules)


def _count_layer_rows(
    lake: Lake,
    views: Views,
    source_counts: Mapping[Month, int],
    loaded_counts: Mapping[Month, int],
) -> DataFrame:
    """Count the rows in each layer for the months available in the source.

    Newly loaded months reuse their bronze counts from ``loaded_counts``.
    """
    known_counts = create_local_df(
        lake.spark,
        (
            (*month, source_counts[month], loaded_counts[month])
            for month in source_counts
        ),
        "file_year string, file_month string, source_rows bigint, bronze_rows bigint",
    )
    previously_loaded = lake.bronze.lineage(
        [month for month in source_counts if not loaded_counts[month]]
    )
    bronze = _aggregate_by_month(
        previously_loaded, "bronze_rows", count("published_at").alias("reissued_rows")
    )
    silver = _aggregate_by_month(
        views.read(SILVER_TRIPS),
        "silver_rows",
        count_where(f"NOT ({IS_CLEAN_TRIP})", "excluded_rows"),
    )
    gold = _aggregate_by_month(
        resolve_dimension_keys(
            views.read(LABELLED_TRIPS), views.read(DIMENSION_VIEWS[LOCATION])
        ),
        "gold_rows",
        count_where(all_not_null_sql(*ROUTE_KEYS), "gold_zoned_rows"),
        *sum_columns("total_amount"),
    )
    revenue = expr(
        "CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS gold_revenue"
    )
    return (
        union_all([known_counts, bronze, silver, gold])
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(*sum_columns(*_COUNT_COLUMNS, "reissued_rows"), revenue)
        .fillna(0, [*_COUNT_COLUMNS, "reissued_rows"])
        .filter("source_rows > 0")
    )


def _aggregate_by_month(
    df: DataFrame, count_alias: str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*FILE_MONTH_COLUMNS).agg(row_count(count_alias), *extra_aggs)
