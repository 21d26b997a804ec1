"""Trip volume and revenue reports over time and by dimension, using clean trips only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, grouping_id, try_divide, year

from farehouse.functions.aggregates import (
    count_where,
    row_count,
    fraction_of_total,
    sum_columns,
)
from farehouse.functions.amounts import (
    mean_amount,
    cents_to_decimal,
    money_sum,
    money_sum_or_zero,
)
from farehouse.functions.times import dates_until_next_row, month_index, month_of
from farehouse.operators.cleaning import clean_trips, dated_trips
from farehouse.operators.dimensions import (
    FLAT_FARE_CENTS,
    FLAT_RATE,
    IS_AIRPORT,
    PAYMENT_TYPE,
    RATE_CODE,
    zone_ids,
)
from farehouse.operators.star import with_code_labels, with_zone_labels


def monthly_kpis(raw_df: DataFrame) -> DataFrame:
    """Compute monthly trip KPIs, with month-over-month and year-over-year revenue growth."""

    def compute_growth(months: int) -> Column:
        lag_window = Window.orderBy(month_index("pickup_month")).rangeBetween(
            -months, -months
        )
        revenue = col("revenue").cast("double")
        return try_divide(revenue, F.max(revenue).over(lag_window)) - 1

    return (
        dated_trips(raw_df)
        .groupBy("pickup_month")
        .agg(
            row_count("trip_count"),
            money_sum("total_cents").alias("revenue"),
            money_sum("tip_cents").alias("tips"),
            mean_amount("fare_cents").alias("avg_fare"),
            mean_amount("distance_hundredths").alias("avg_distance"),
            avg("trip_duration_mins").alias("avg_duration"),
            expr(
                "avg(passenger_count) FILTER (WHERE is_passenger_known = 1) AS avg_passengers"
            ),
        )
        .withColumns(
            {"mom_growth": compute_growth(1), "yoy_growth": compute_growth(12)}
        )
    )


def daily_trend(raw_df: DataFrame) -> DataFrame:
    """Compute gap-filled daily trips and revenue, with rolling 7-day and year-to-date revenue."""
    rolling_window = Window.orderBy("pickup_date").rowsBetween(-6, Window.currentRow)
    ytd_window = Window.partitionBy(year("pickup_date")).orderBy("pickup_date")
    return (
        dated_trips(raw_df)
        .groupBy(col("pickup_date").alias("day"))
        .agg(row_count("trips"), *sum_columns("total_cents"))
        .withColumn("days", dates_until_next_row("day"))
        .withColumn("pickup_date", explode("days"))
        .selectExpr(
            "pickup_date",
            "IF(pickup_date = day, trips, 0) AS trip_count",
            "IF(pickup_date = day, coalesce(total_cents, 0), 0) AS cents",
        )
        .select(
            "pickup_date",
            "trip_count",
            cents_to_decimal("cents").alias("revenue"),
            cents_to_decimal(F.sum("cents").over(rolling_window)).alias("revenue_7d"),
            cents_to_decimal(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
        )
    )


def revenue_cube(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute totals for all 16 grouping sets of month, pickup borough, vendor and payment type.

    The ``rollup_level`` bitmask distinguishes a rolled-up dimension from an actual null. Trips are
    pre-aggregated by zone so that the cube does not expand every trip into 16 rows.
    """
    code_columns = ["vendor_id", "payment_type_id"]
    dimensions = ["pickup_month", "pickup_borough", *code_columns]
    zone_totals_df = (
        clean_trips(raw_df)
        .groupBy(
            month_of("pickup_datetime").alias("pickup_month"),
            "pickup_location_id",
            *code_columns,
        )
        .agg(row_count("trip_count"), *sum_columns("total_cents", "tip_cents"))
    )
    return (
        with_zone_labels(zone_totals_df, zones_df, ["pickup"])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *sum_columns("trip_count"),
            money_sum_or_zero("total_cents").alias("revenue"),
            money_sum_or_zero("tip_cents").alias("tips"),
        )
        .select("rollup_level", *dimensions, "trip_count", "revenue", "tips")
    )


def payment_mix(raw_df: DataFrame) -> DataFrame:
    """Compute each payment type's monthly trip share, tipped trip count and tip rate."""
    group_keys = ["pickup_month", PAYMENT_TYPE.key]
    tips_sql = "sum(tip_cents) FILTER (WHERE fare_cents IS NOT NULL)"
    fares_sql = "sum(fare_cents) FILTER (WHERE tip_cents IS NOT NULL)"
    totals_df = (
        dated_trips(raw_df)
        .groupBy(*group_keys)
        .agg(
            row_count("trip_count"),
            count_where("tip_cents > 0", "tipped_trips"),
            expr(f"try_divide({tips_sql}, {fares_sql}) AS tip_rate"),
        )
    )
    return with_code_labels(totals_df, PAYMENT_TYPE).select(
        *group_keys,
        PAYMENT_TYPE.label,
        "trip_count",
        "tipped_trips",
        fraction_of_total("trip_count", "pickup_month").alias("trip_share"),
        "tip_rate",
    )


def rate_code_summary(raw_df: DataFrame) -> DataFrame:
    """Compute trip share and averages per rate code, and count flat-rate fare mismatches."""
    mismatch_count_sql = f"IF({RATE_CODE.key} = {FLAT_RATE}, count_if(fare_cents <> {FLAT_FARE_CENTS}), NULL)"
    totals_df = (
        clean_trips(raw_df)
        .groupBy(RATE_CODE.key)
        .agg(
            row_count("trip_count"),
            mean_amount("fare_cents").alias("avg_fare"),
            mean_amount("distance_hundredths").alias("avg_distance"),
            expr(mismatch_count_sql).alias("off_flat_trips"),
        )
    )
    return with_code_labels(totals_df, RATE_CODE).select(
        RATE_CODE.key,
        RATE_CODE.label,
        "trip_count",
        fraction_of_total("trip_count").alias("trip_share"),
        "avg_fare",
        "avg_distance",
        "off_flat_trips",
    )


def airport_summary(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Summarize monthly trips to and from each airport. A trip between airports counts for both."""
    airports_df = zones_df.filter(IS_AIRPORT)
    unpivot_sql = (
        "stack(2, 'from', pulocationid, 'to', dolocationid) AS (direction, place)"
    )
    airport_trips_df = raw_df.selectExpr("*", unpivot_sql).join(
        zone_ids(airports_df, "location_id"), expr("place = location_id")
    )
    totals_df = (
        dated_trips(airport_trips_df, keep=["location_id", "direction"])
        .groupBy("location_id", "direction", "pickup_month")
        .agg(
            row_count("trip_count"),
            mean_amount("fare_cents").alias("avg_fare"),
            avg("trip_duration_mins").alias("avg_duration"),
            money_sum("tolls_cents").alias("tolls"),
            money_sum("airport_fee_cents").alias("airport_fees"),
        )
    )
    return totals_df.join(airports_df, "location_id", "left").select(
        "location_id", "zone_name", *totals_df.columns[1:]
    )
