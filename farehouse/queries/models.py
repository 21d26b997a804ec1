"""Model queries: prediction, forecasting, clustering and anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.lake.tables import open_tables
from farehouse.models import anomalies, clusters, forecast, trips


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the fare of each trip since July 2025, training on earlier trips."""
    tables = open_tables(spark, folder)
    return trips.predict_fares(tables.trips, tables.zones)


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the duration of each trip since July 2025, training on earlier trips."""
    tables = open_tables(spark, folder)
    return trips.predict_durations(tables.trips, tables.zones)


def card_tip_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict tip probability for each card-paid trip since July 2025, training on earlier ones."""
    tables = open_tables(spark, folder)
    return trips.predict_card_tips(tables.trips, tables.zones)


def daily_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily pickups per borough for February 2026."""
    tables = open_tables(spark, folder)
    return forecast.forecast_demand(tables.trips, tables.zones)


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by daily demand profile, e.g. office or nightlife."""
    tables = open_tables(spark, folder)
    return clusters.cluster_zones(tables.trips, tables.zones)


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score per clean trip, to find meter faults that the fixed rules miss."""
    tables = open_tables(spark, folder)
    return anomalies.score_anomalies(tables.trips, tables.zones)
