"""Forecast daily pickups per borough as a smoothed level times day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_diff, expr, lit

from farehouse.functions.aggregates import row_count, sum_columns
from farehouse.operators.cleaning import dated_trips
from farehouse.operators.frames import union_all

FORECAST_START = date(2026, 2, 1)

# Weekly exponential decay factors: the level adapts quickly, the seasonality slowly.
_LEVEL_DECAY = 0.8
_PATTERN_DECAY = 0.98
# Pseudocount added to every weekday, so low-volume boroughs shrink toward flat seasonality.
_PATTERN_PRIOR = 10


def forecast_demand(
    raw: DataFrame, zones: DataFrame, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using prior pickups, and include the actual counts."""
    boroughs_df = zones.filter("borough IS NOT NULL")
    zone_counts_df = (
        dated_trips(raw)
        .groupBy(
            col("pickup_location_id").alias("location_id"),
            date_diff("pickup_date", lit(start)).alias("day"),
        )
        .agg(row_count("trips"))
        .join(boroughs_df, "location_id")
    )
    day_offsets_sql = f"explode(sequence(0, {days - 1})) AS day"
    horizon_df = boroughs_df.selectExpr("borough", day_offsets_sql, "0L AS trips")
    daily_df = (
        union_all([zone_counts_df, horizon_df])
        .groupBy("borough", "day")
        .agg(*sum_columns("trips"))
        .withColumn("weeks_ago", expr("IF(day < 0, (-day - 1) DIV 7, NULL)"))
    )

    borough_window = Window.partitionBy("borough")
    weekday_window = Window.partitionBy("borough", expr("pmod(day, 7)"))
    level_sum, seasonal_sum = (
        F.sum(col("trips") * F.pow(lit(decay), "weeks_ago"))
        for decay in (_LEVEL_DECAY, _PATTERN_DECAY)
    )
    history_weeks = F.max("weeks_ago").over(borough_window) + 1
    total_weight = (1 - F.pow(lit(_LEVEL_DECAY), history_weeks)) / (1 - _LEVEL_DECAY)
    weekly_trips = level_sum.over(borough_window) / total_weight
    day_share = (
        coalesce(seasonal_sum.over(weekday_window), lit(0)) + _PATTERN_PRIOR
    ) / (seasonal_sum.over(borough_window) + 7 * _PATTERN_PRIOR)
    return (
        daily_df.withColumn(
            "forecast_trips", coalesce(weekly_trips * day_share, lit(0.0))
        )
        .filter(col("day").between(0, days - 1))
        .select(
            "borough",
            date_add(lit(start), "day").alias("forecast_date"),
            col("trips").alias("actual_trips"),
            "forecast_trips",
        )
    )
