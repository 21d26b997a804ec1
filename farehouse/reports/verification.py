"""Data quality checks for the published layers."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, row_number

from farehouse.errors import require
from farehouse.functions.aggregates import count_where, row_count
from farehouse.operators.cleaning import FLAG_COUNTS
from farehouse.operators.dimensions import (
    STATIC_DIMENSIONS,
    EXPECTED_MEMBER_COUNTS,
    LOCATION,
    Dimensions,
)
from farehouse.operators.frames import cache_eagerly, union_all

log = logging.getLogger(__name__)


def silver_summary(silver_df: DataFrame) -> DataFrame:
    """Return one row with flag counts, minimum tip, null airport fees and valid trip durations."""
    duration_sql = "IF(is_valid_trip = 1, trip_duration_mins, NULL) AS duration"
    return silver_df.selectExpr("*", duration_sql).agg(
        row_count("total_trips"),
        *(
            expr(f"sum(int({predicate})) AS {name}")
            for name, predicate in FLAG_COUNTS.items()
        ),
        F.min("tip_amount").alias("min_tip"),
        count_where("airport_fee IS NULL", "null_airport_fees"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        expr("int(sum(duration) DIV nullif(count(duration), 0)) AS avg_duration"),
    )


def verify_silver(silver_df: DataFrame) -> DataFrame:
    """Return the :func:`silver_summary`, raising ``CheckFailed`` if a cleaning check fails."""
    summary_df = cache_eagerly(silver_summary(silver_df), "summary")
    stats = summary_df.first()
    require((stats.min_tip or 0) >= 0, f"silver holds a tip of {stats.min_tip}")
    require(
        not stats.null_airport_fees, f"{stats.null_airport_fees} airport fees are null"
    )
    require(
        (stats.min_duration or 0) >= 0,
        f"a valid trip lasts {stats.min_duration} minutes",
    )
    return summary_df


def first_locations(zones_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the zones with the lowest IDs, to spot-check how the zone file was parsed.

    Rows are sorted by ID and include ``location_rank`` and the total ``location_count``.
    """
    preview_df = (
        zones_df.filter("location_id IS NOT NULL").orderBy("location_id").limit(limit)
    )
    rank = row_number().over(Window.orderBy("location_id")).alias("location_rank")
    location_count = zones_df.agg(row_count("size")).scalar().alias("location_count")
    return preview_df.select(rank, *zones_df.columns, location_count).orderBy(
        "location_rank"
    )


def verify_dimensions(dimensions: Dimensions) -> DataFrame:
    """Return the union of all dimension members, each with its dimension's ``member_count``.

    Logs the member counts and the first few locations. Unexpected counts are logged as warnings.
    """
    static_member_dfs = (
        dimensions[dimension.name].selectExpr(
            f"'{dimension.name}' AS dimension",
            f"bigint({dimension.key}) AS member_id",
            f"{dimension.label} AS label",
            f"{dimension.code} AS short_code",
        )
        for dimension in STATIC_DIMENSIONS
    )
    zone_members_df = dimensions[LOCATION].selectExpr(
        f"'{LOCATION}' AS dimension",
        "location_id AS member_id",
        "zone_name AS label",
        "borough",
        "service_zone",
    )
    members_df = union_all([*static_member_dfs, zone_members_df])

    counts = dict(members_df.groupBy("dimension").count().collect())
    for name, expected in EXPECTED_MEMBER_COUNTS.items():
        actual = counts.get(name, 0)
        level = logging.INFO if actual == expected else logging.WARNING
        log.log(
            level,
            "dimension %s has %d members; %d are expected",
            name,
            actual,
            expected,
        )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "the first locations are %s",
            first_locations(dimensions[LOCATION]).collect(),
        )

    count_map = create_map(*(lit(item) for pair in counts.items() for item in pair))
    return members_df.withColumn(
        "member_count", count_map[col("dimension")].cast("bigint")
    )
