"""Route and zone graph reports on clean trips. A route is a pickup and dropoff location pair."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, expr, row_number

from farehouse.functions.aggregates import row_count, fraction_of_total, sum_columns
from farehouse.functions.amounts import mean_amount, money_sum
from farehouse.functions.predicates import all_not_null_sql
from farehouse.operators.cleaning import clean_trips
from farehouse.operators.graphs import compute_shortest_paths, compute_pagerank
from farehouse.operators.quantiles import compute_exact_quantiles
from farehouse.operators.star import ROUTE_KEYS, filter_known_zones, with_zone_labels

MEDIAN = Fraction(1, 2)


def borough_flows(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute trips, revenue and averages per borough pair. Unmatched zones get a null borough."""
    route_totals_df = (
        clean_trips(raw_df)
        .groupBy(*ROUTE_KEYS)
        .agg(
            row_count("trip_count"),
            *sum_columns("total_cents", "fare_cents", "trip_duration_mins"),
            count("fare_cents").alias("fares"),
            count("trip_duration_mins").alias("durations"),
        )
    )
    return (
        with_zone_labels(route_totals_df, zones_df)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            *sum_columns("trip_count"),
            money_sum("total_cents").alias("revenue"),
            expr("try_divide(sum(fare_cents), sum(fares)) / 100 AS avg_fare"),
            expr("try_divide(sum(trip_duration_mins), sum(durations)) AS avg_duration"),
        )
        .withColumn("origin_share", fraction_of_total("trip_count", "pickup_borough"))
    )


def top_routes(raw_df: DataFrame, zones_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the busiest routes with zone names and averages, breaking ties by lowest IDs."""
    sort_keys = [desc("trip_count"), *ROUTE_KEYS]
    top_routes_df = (
        _get_trips_with_route(raw_df)
        .groupBy(*ROUTE_KEYS)
        .agg(
            row_count("trip_count"),
            mean_amount("fare_cents").alias("avg_fare"),
            avg("trip_duration_mins").alias("avg_duration"),
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .withColumn("route_rank", row_number().over(Window.orderBy(*sort_keys)))
    )
    return with_zone_labels(top_routes_df, zones_df).select(
        "route_rank",
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "avg_fare",
        "avg_duration",
    )


def duration_percentiles(raw_df: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration per route, in minutes."""
    quantiles = {"p50_mins": MEDIAN, "p90_mins": Fraction(9, 10)}
    percentiles_df = compute_exact_quantiles(
        _get_trips_with_route(raw_df), ROUTE_KEYS, "trip_duration_mins", quantiles
    )
    return percentiles_df.withColumnRenamed("value_count", "trip_count")


def zone_flow_rank(
    raw_df: DataFrame, zones_df: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count.

    The random walk follows an outgoing trip with probability ``damping``, or jumps to any zone.
    """
    edges_df = filter_known_zones(
        clean_trips(raw_df).groupBy(*ROUTE_KEYS).count(), zones_df
    )
    scores_df = compute_pagerank(
        edges_df.select(*ROUTE_KEYS, "count").toDF("origin", "target", "weight"),
        zones_df.selectExpr("location_id AS node", "zone_name"),
        damping,
    )
    return scores_df.withColumnRenamed("node", "location_id")


def travel_times(
    raw_df: DataFrame, zones_df: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest paths between zones by travel time.

    Each edge (leg) is a route between different zones with at least ``min_trips`` non-null trip
    durations, weighted by their median.
    """
    trips_df = filter_known_zones(clean_trips(raw_df), zones_df).filter(
        " <> ".join(ROUTE_KEYS)
    )
    edges_df = compute_exact_quantiles(
        trips_df,
        ROUTE_KEYS,
        "trip_duration_mins",
        {"minutes": MEDIAN},
        interpolate=False,
    ).filter(col("value_count") >= min_trips)
    paths_df = compute_shortest_paths(
        edges_df.select(*ROUTE_KEYS, "minutes").toDF("origin", "target", "length")
    )
    return paths_df.toDF("from_location_id", "to_location_id", "travel_mins", "legs")


def _get_trips_with_route(raw_df: DataFrame) -> DataFrame:
    return clean_trips(raw_df).filter(all_not_null_sql(*ROUTE_KEYS))
