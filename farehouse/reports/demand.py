"""Taxi demand reports by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from farehouse.functions.aggregates import (
    count_where,
    row_count,
    fraction_of_total,
    sum_columns,
)
from farehouse.functions.amounts import mean_amount, money_sum_or_zero
from farehouse.functions.predicates import all_not_null_sql
from farehouse.functions.times import (
    elapsed_seconds,
    operating_day_window,
    window_bounds,
)
from farehouse.operators.cleaning import clean_trips, dated_trips
from farehouse.operators.intervals import compute_daily_peaks
from farehouse.operators.star import TRIP_ENDS
from farehouse.schemas import PICKUP


def trips_per_window(raw_df: DataFrame) -> DataFrame:
    """Count raw trips and distinct source files per operating day (06:00 to 06:00)."""
    return (
        raw_df.groupBy(operating_day_window(PICKUP), "source_file")
        .agg(row_count("trip_count"))
        .groupBy(*window_bounds())
        .agg(*sum_columns("trip_count"), row_count("file_count"))
    )


def weekday_hour_demand(raw_df: DataFrame) -> DataFrame:
    """Compute clean trip count, mean fare and speed for each of the 168 hours of the week."""
    hours_df = raw_df.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24) + 1 AS pickup_weekday", "int(id % 24) AS pickup_hour"
    )
    filter_sql = f"FILTER (WHERE {all_not_null_sql('distance_hundredths', 'seconds')})"
    miles_sql = f"sum(distance_hundredths) {filter_sql} / 100"
    hours_sql = f"sum(seconds) {filter_sql} / 3600"
    totals_df = (
        dated_trips(raw_df)
        .withColumn("seconds", elapsed_seconds("pickup_datetime", "dropoff_datetime"))
        .groupBy(expr("weekday(pickup_date) + 1 AS pickup_weekday"), "pickup_hour")
        .agg(
            row_count("trip_count"),
            mean_amount("fare_cents").alias("avg_fare"),
            expr(f"try_divide({miles_sql}, {hours_sql}) AS speed_mph"),
        )
    )
    return hours_df.join(totals_df, hours_df.columns, "left").fillna({"trip_count": 0})


def top_pickup_zones(
    raw_df: DataFrame, zones_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each borough's ``top_n`` zones by clean pickups, breaking ties by lowest ID."""
    rank_window = Window.partitionBy("borough").orderBy(
        desc("trip_count"), "location_id"
    )
    return (
        clean_trips(raw_df)
        .groupBy(col("pickup_location_id").alias("location_id"))
        .agg(row_count("trip_count"), money_sum_or_zero("total_cents").alias("revenue"))
        .join(zones_df, "location_id")
        .select(
            "borough",
            row_number().over(rank_window).alias("zone_rank"),
            "location_id",
            "zone_name",
            "trip_count",
            "revenue",
            fraction_of_total("trip_count", "borough").alias("borough_share"),
        )
        .filter(col("zone_rank") <= top_n)
    )


def hourly_net_flow(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute the net flow of clean trips (dropoffs minus pickups) per zone and hour of day."""
    stack_args = ", ".join(
        f"'{end}', {end}_location_id, hour({end}_datetime)" for end in TRIP_ENDS
    )
    join_keys = ["location_id", "hour_of_day"]
    counts_df = (
        clean_trips(raw_df)
        .selectExpr(f"stack(2, {stack_args}) AS (kind, location_id, hour_of_day)")
        .groupBy(*join_keys)
        .agg(*(count_where(f"kind = '{end}'", f"{end}s") for end in TRIP_ENDS))
    )
    return (
        zones_df.selectExpr(
            "location_id", "zone_name", "explode(sequence(0, 23)) AS hour_of_day"
        )
        .join(counts_df, join_keys, "left")
        .fillna(0, ["pickups", "dropoffs"])
        .select("location_id", "zone_name", "hour_of_day", "pickups", "dropoffs")
        .withColumn("net_flow", expr("dropoffs - pickups"))
    )


def peak_trips_in_progress(raw_df: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent clean trips and when it is first reached."""
    peaks_df = compute_daily_peaks(
        clean_trips(raw_df), "pickup_datetime", "dropoff_datetime"
    )
    return peaks_df.toDF("trip_date", "peak_trips", "peak_at")
