"""The star-schema extracts that the trip dashboard imports.

A dashboard can't import individual trips at full scale, so the facts are additive totals at three
grains, whose size depends on the date range and dimension cardinality. Each mean can be recomputed
from a total and the corresponding non-null count.

The totals are also stored per source file, so a refresh reads only new or changed files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farehouse.functions.aggregates import row_count, sum_columns
from farehouse.functions.amounts import money_sum_or_zero
from farehouse.functions.quoting import alias_expressions
from farehouse.functions.times import dates_until_next_row
from farehouse.lake import Lake
from farehouse.operators.cleaning import clean_trips, with_pickup_calendar
from farehouse.operators.dimensions import STATIC_DIMENSIONS, all_dimensions
from farehouse.operators.frames import union_all
from farehouse.operators.star import ROUTE_KEYS, resolve_dimension_keys

DASHBOARD = "dashboard"

GRAINS = {
    "fact_zone_days": [
        "pickup_date",
        "pickup_location_id",
        *(dim.key for dim in STATIC_DIMENSIONS),
    ],
    "fact_hours": ["pickup_date", "pickup_hour"],
    "fact_route_months": ["pickup_month", *ROUTE_KEYS],
}
_GRAIN_COLUMNS = list(
    dict.fromkeys(name for grain in GRAINS.values() for name in grain)
)

_COUNTS = {
    "trip_count": "count(1)",
    "trips_with_fare": "count(fare_cents)",
    "trips_with_miles": "count(distance_hundredths)",
    "trips_with_minutes": "count(trip_duration_mins)",
    "minutes": "coalesce(sum(trip_duration_mins), 0)",
}
_AMOUNTS = {
    "revenue": "total_cents",
    "fares": "fare_cents",
    "tips": "tip_cents",
    "miles": "distance_hundredths",
}


def refresh_dashboard(lake: Lake, raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Reaggregate the complete files in ``raw``, keep all others, and publish extracts together.

    Returns one row per extract as read back, with the trip count and revenue of each fact table.
    """
    release = lake.release(DASHBOARD)
    with lake.lock(DASHBOARD):
        totals = resolve_dimension_keys(_update_file_totals(lake, raw), zones)
        facts = {
            name: _build_fact_extract(totals, grain) for name, grain in GRAINS.items()
        }
        dimensions = all_dimensions(zones) | {"date": _build_date_dimension(totals)}
        extracts = facts | {
            f"dim_{name}": members for name, members in dimensions.items()
        }
        release.write(extracts)

    control_totals = [
        *sum_columns("trip_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    ]
    return union_all(
        release.read(name).agg(
            lit(name).alias("extract"),
            row_count("row_count"),
            *(control_totals if name in facts else []),
        )
        for name in extracts
    )


def _update_file_totals(lake: Lake, raw: DataFrame) -> DataFrame:
    """Upsert each file's totals at every grain, computed in a single pass over its trips."""
    new_totals = (
        with_pickup_calendar(clean_trips(raw, keep=["source_file"]))
        .groupingSets(
            [["source_file", *grain] for grain in GRAINS.values()],
            "source_file",
            *_GRAIN_COLUMNS,
        )
        .agg(
            F.grouping_id().alias("left_out"),
            *map(expr, alias_expressions(_COUNTS)),
            *sum_columns(*_AMOUNTS.values()),
        )
    )
    table = lake.gold(f"{DASHBOARD}_by_file")
    source_files = raw.select("source_file").distinct()
    unchanged_totals = table.read_or_empty(new_totals.schema).join(
        source_files, "source_file", "left_anti"
    )
    return table.write(union_all([unchanged_totals, new_totals]))


def _build_fact_extract(totals: DataFrame, grain: list[str]) -> DataFrame:
    grouping_id = sum(
        1 << bit
        for bit, name in enumerate(reversed(_GRAIN_COLUMNS))
        if name not in grain
    )
    amounts = (
        money_sum_or_zero(source_col).alias(name)
        for name, source_col in _AMOUNTS.items()
    )
    grain_totals = totals.filter(col("left_out") == grouping_id)
    return grain_totals.groupBy(*grain).agg(*sum_columns(*_COUNTS), *amounts)


def _build_date_dimension(totals: DataFrame) -> DataFrame:
    """Build one row per day, covering full months from the first pickup to the last."""
    month_bounds = (
        "explode(array(trunc(pickup_date, 'month'), last_day(pickup_date))) AS day"
    )
    return (
        totals.filter("pickup_date IS NOT NULL")
        .selectExpr(month_bounds)
        .distinct()
        .select(dates_until_next_row("day").alias("days"))
        .selectExpr("explode(days) AS calendar_date")
        .selectExpr(
            "calendar_date",
            "year(calendar_date) AS year",
            "quarter(calendar_date) AS quarter",
            "trunc(calendar_date, 'month') AS month_start",
            "monthname(calendar_date) AS month_name",
            "weekday(calendar_date) + 1 AS weekday",
            "dayname(calendar_date) AS weekday_name",
            "weekday(calendar_date) >= 5 AS is_weekend",
        )
    )
