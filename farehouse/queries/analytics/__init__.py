"""Trip analytics queries for the dashboard and analysts."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.lake.tables import open_tables
from farehouse.reports import demand, revenue, routes


def gold_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly KPIs with month-over-month and year-over-year growth."""
    return revenue.monthly_kpis(open_tables(spark, folder).trips)


def gold_daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily trips and revenue, with rolling seven-day and year-to-date totals."""
    return revenue.daily_trend(open_tables(spark, folder).trips)


def gold_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of trips and revenue over month, borough, vendor and payment type."""
    tables = open_tables(spark, folder)
    return revenue.revenue_cube(tables.trips, tables.zones)


def payment_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trip share and tip metrics for each payment type."""
    return revenue.payment_mix(open_tables(spark, folder).trips)


def rate_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize trip share, fares and flat fare mismatches by rate code."""
    return revenue.rate_code_summary(open_tables(spark, folder).trips)


def airport_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize monthly trips to and from each airport, with fares, durations, tolls and fees."""
    tables = open_tables(spark, folder)
    return revenue.airport_summary(tables.trips, tables.zones)


def trips_per_daily_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw trips in daily tumbling windows starting at 06:00."""
    return demand.trips_per_window(open_tables(spark, folder).trips)


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand, mean fare and traffic speed by weekday and hour."""
    return demand.weekday_hour_demand(open_tables(spark, folder).trips)


def top_pickup_zones_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five busiest pickup zones in each borough."""
    tables = open_tables(spark, folder)
    return demand.top_pickup_zones(tables.trips, tables.zones)


def zone_hourly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net inflow or outflow of cabs by zone and hour."""
    tables = open_tables(spark, folder)
    return demand.hourly_net_flow(tables.trips, tables.zones)


def trips_in_progress_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return peak concurrent trips per day, which indicates the required fleet size."""
    return demand.peak_trips_in_progress(open_tables(spark, folder).trips)


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips, revenue, and typical fare and duration for each pair of boroughs."""
    tables = open_tables(spark, folder)
    return routes.borough_flows(tables.trips, tables.zones)


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 zone-to-zone routes by trip count."""
    tables = open_tables(spark, folder)
    return routes.top_routes(tables.trips, tables.zones)


def route_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration for each route."""
    return routes.duration_percentiles(open_tables(spark, folder).trips)


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by their long-run probability in a random walk over observed trips."""
    tables = open_tables(spark, folder)
    return routes.zone_flow_rank(tables.trips, tables.zones)


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate travel times for all zone pairs by chaining routes with enough observations."""
    tables = open_tables(spark, folder)
    return routes.travel_times(tables.trips, tables.zones)
