"""K-means clustering of zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farehouse.operators.cleaning import dated_trips
from farehouse.operators.frames import materialize, run_concurrently

# A single initialisation can waste a cluster on one outlier zone.
_KMEANS_RUNS = 3
_MAX_ITERATIONS = 200


def build_hourly_profiles(
    raw: DataFrame, zones: DataFrame, min_trips: int
) -> DataFrame:
    """Return ``trip_count`` and 24 hourly shares per zone with at least ``min_trips`` clean pickups."""
    shares_sql = ", ".join(
        f"sum(IF(pickup_hour = {n}, count, 0)) / sum(count)" for n in range(24)
    )
    return (
        dated_trips(raw)
        .groupBy(col("pickup_location_id").alias("location_id"), "pickup_hour")
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trip_count"), expr(f"array({shares_sql}) AS profile")
        )
        .filter(col("trip_count") >= min_trips)
        .join(zones, "location_id")
        .select("location_id", "zone_name", "trip_count", "profile")
    )


def cluster_zones(
    raw: DataFrame, zones: DataFrame, k: int = 4, min_trips: int = 20, seed: int = 42
) -> DataFrame:
    """Assign a ``cluster_id`` to each zone that has a profile. The trips are scanned only once."""
    profiles = build_hourly_profiles(raw, zones, min_trips).sortWithinPartitions(
        "location_id"
    )
    return with_clusters(materialize(profiles, "profiles"), k, seed).drop("profile")


def with_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``cluster_id`` for each ``profile``, using the lowest-cost of several k-means runs."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit(run_index: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, initSteps=k, maxIter=_MAX_ITERATIONS, tol=0, seed=seed + run_index
        )
        return kmeans.setPredictionCol("cluster_id").fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit, range(_KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
