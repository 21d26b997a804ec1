"""Test model accuracy on held-out trips."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, isnull

from farehouse.models.anomalies import score_anomalies
from farehouse.models.clusters import build_hourly_profiles, with_clusters
from farehouse.models.forecast import forecast_demand
from farehouse.models.linear import (
    Factor,
    LinearModel,
    Term,
    absolute_loss,
    squared_loss,
)
from farehouse.models.trips import predict_card_tips, predict_durations, predict_fares
from farehouse.queries import models, with_shared_sql
from farehouse.schemas import DROPOFF, PICKUP
from farehouse.sources.tables import Tables
from tests.building import frame, make_trip, values, zones
from tests.comparing import assert_tables_equal, run_sql

AFTER_CUTOFF_FILTER = "pickup_datetime >= '2025-07-01'"


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scale(request, data_root) -> str:
    return str(data_root / request.param)


def query_clean_trips(folder: str, columns: str, condition: str):
    trips_sql = "(SELECT *, (tip_amount > 0)::INT AS tipped FROM clean)"
    return run_sql(
        with_shared_sql(f"SELECT {columns} FROM {trips_sql} WHERE {condition}"), folder
    )


@pytest.mark.parametrize(
    ("query", "target", "most"),
    [
        (models.fare_model, "fare_amount", 0.3),
        (models.trip_duration_model, "trip_duration_mins", 0.5),
    ],
)
def test_regression_beats_median_baseline(spark, scale, query, target, most):
    scored_pdf = query(spark, scale).toArrow().to_pandas()
    actual = scored_pdf[target].astype(float)
    predicted = scored_pdf.iloc[:, -1]
    median = query_clean_trips(
        scale, f"median({target}::DOUBLE)", f"NOT {AFTER_CUTOFF_FILTER}"
    )[0][0].as_py()
    assert (actual - predicted).abs().median() <= most * (
        actual - median
    ).abs().median()


def test_tip_model_meets_minimum_roc_auc(spark, scale):
    scored_pdf = models.card_tip_model(spark, scale).toArrow().to_pandas()
    tipped = scored_pdf.tipped == 1
    mean_negatives_outranked = (
        scored_pdf.tip_probability.rank()[tipped].mean() - (tipped.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~tipped).sum() >= 0.65


@pytest.mark.parametrize(
    ("query", "condition", "least", "greatest"),
    [
        (models.fare_model, "fare_amount IS NOT NULL", -1e6, 1e6),
        (models.trip_duration_model, "trip_duration_mins IS NOT NULL", 0, 1e6),
        (models.card_tip_model, "payment_type_id = 1 AND tip_amount IS NOT NULL", 0, 1),
    ],
    ids=["fare", "duration", "tip"],
)
def test_every_holdout_trip_gets_a_prediction(
    spark, folder, query, condition, least, greatest
):
    scored_table = query(spark, folder).toArrow()
    *trip_cols, prediction_col = scored_table.column_names
    holdout_trips = query_clean_trips(
        folder, ", ".join(trip_cols), f"{AFTER_CUTOFF_FILTER} AND {condition}"
    )
    assert_tables_equal(scored_table.select(trip_cols), holdout_trips)
    assert scored_table[prediction_col].to_pandas().between(least, greatest).all()


@pytest.mark.parametrize(
    ("predict", "changes"),
    [
        (predict_fares, {"fare_amount": "sqrt(abs({0}) * 500) * sign({0})"}),
        (predict_durations, {DROPOFF: f"{{0}} + ({{0}} - {PICKUP})"}),
        (predict_card_tips, {"tip_amount": "{0} * 0", "total_amount": "{0} * 2"}),
    ],
    ids=["fare", "duration", "tip"],
)
def test_holdout_targets_do_not_leak_into_predictions(
    spark, sample_folder, predict, changes
):
    tables = Tables(spark, sample_folder)
    holdout_filter = f"{PICKUP} >= '2025-07-01'"
    perturbed_df = tables.trips.withColumns(
        {
            name: expr(f"IF({holdout_filter}, {sql.format(name)}, {name})")
            for name, sql in changes.items()
        }
    )
    before_df, after_df = (
        predict(raw_df, tables.zones) for raw_df in (tables.trips, perturbed_df)
    )
    assert values(after_df, after_df.columns[-1]) == pytest.approx(
        values(before_df, before_df.columns[-1])
    )


def test_predictions_are_null_without_training_trips(spark):
    raw_df = frame(spark, [make_trip("2025-08-01")])
    zones_df = zones(spark)
    for predict in (predict_fares, predict_durations, predict_card_tips):
        scored_df = predict(raw_df, zones_df)
        assert values(scored_df, scored_df.columns[-1]) == [None]


def test_duration_model_does_not_cap_long_durations(spark):
    raw_df = frame(
        spark, [*[make_trip(minutes=600)] * 50, make_trip("2025-08-01 08:00")]
    )
    predicted = values(predict_durations(raw_df, zones(spark)), "predicted_mins")
    assert predicted == pytest.approx([600], rel=0.01)


def test_each_borough_gets_a_distinct_factor_level(spark):
    zones_df = zones(spark, 40).withColumn("borough", col("zone_name"))
    train_trips = [
        make_trip(minutes=5 * zone, pulocationid=zone) for zone in range(1, 41)
    ] * 20
    holdout_trips = [
        make_trip("2025-08-01 08:00", pulocationid=zone) for zone in range(1, 41)
    ]
    scored_df = predict_durations(frame(spark, train_trips + holdout_trips), zones_df)
    minutes = [
        predicted
        for _, predicted in values(scored_df, "pickup_location_id", "predicted_mins")
    ]
    assert (np.diff(minutes) > 1).all()


def test_models_support_a_distinct_borough_per_zone(spark, sample_folder):
    tables = Tables(spark, sample_folder)
    zones_df = tables.zones.withColumn("borough", col("location_id").cast("string"))
    for predict in (predict_fares, predict_durations, predict_card_tips):
        scored_df = predict(tables.trips, zones_df)
        assert scored_df.where(isnull(scored_df.columns[-1])).isEmpty()


def test_fare_model_learns_cross_borough_surcharge(spark):
    routes = [{"dolocationid": 1}] * 3 + [{"dolocationid": 2, "fare_amount": 32.0}]
    train_trips = [make_trip(**route) for route in routes] * 20
    holdout_trips = [make_trip("2025-08-01", dolocationid=zone) for zone in (1, 2)]
    scored_df = predict_fares(frame(spark, train_trips + holdout_trips), zones(spark))
    assert values(scored_df, "predicted_fare") == pytest.approx([12, 32], abs=0.01)


def test_fit_logs_non_convergence(spark, caplog):
    df = spark.range(9).selectExpr("double(id * id) AS y", "int(id) AS band")
    LinearModel("y", [Term()], [Factor("band", 9)], absolute_loss).fit(df)
    assert "not settled" not in caplog.text
    LinearModel("y", [Term()], [Factor("band", 9)], absolute_loss, max_steps=2).fit(df)
    assert "the fit of y has not settled after 2 steps" in caplog.text


def test_model_rejects_too_many_factor_level_combinations():
    with pytest.raises(ValueError, match="cells"):
        LinearModel(
            "y", [Term(by=Factor("a", 1_000))], [Factor("b", 1_000)], squared_loss
        )


def test_forecast_is_competitive_with_seasonal_naive_baseline(spark, scale):
    counts_sql = (
        "SELECT borough, pickup_date, count(*) AS n FROM clean JOIN zone_lookup "
    )
    counts_sql += "ON locationid = pickup_location_id GROUP BY ALL"
    rows = run_sql(with_shared_sql(counts_sql), scale).to_pylist()
    trip_counts = {(row["borough"], row["pickup_date"]): row["n"] for row in rows}

    forecast = models.daily_demand_forecast(spark, scale).collect()
    boroughs = run_sql(
        "SELECT DISTINCT borough FROM zone_lookup WHERE borough IS NOT NULL", scale
    )
    assert len(forecast) == 28 * len(boroughs)
    model_error = naive_error = 0
    for borough, day, actual, predicted in forecast:
        assert actual == trip_counts.get((borough, day), 0)
        baseline_day = day - timedelta(weeks=(day.day + 6) // 7)
        naive_error += abs(actual - trip_counts.get((borough, baseline_day), 0))
        model_error += abs(actual - predicted)
    assert model_error <= naive_error + 0.05 * sum(row.actual_trips for row in forecast)


def test_forecast_uses_only_historical_data(spark, folder):
    tables = Tables(spark, folder)
    full_data_forecast_df = forecast_demand(tables.trips, tables.zones).drop(
        "actual_trips"
    )
    history_forecast_df = forecast_demand(
        tables.trips.where(f"{PICKUP} < '2026-02-01'"), tables.zones
    )
    assert_tables_equal(full_data_forecast_df, history_forecast_df.drop("actual_trips"))
    assert all(
        0 <= predicted < np.inf
        for predicted in values(full_data_forecast_df, "forecast_trips")
    )


def test_zone_clusters_converge_with_low_inertia(spark, scale):
    tables = Tables(spark, scale)
    profiles_df = build_hourly_profiles(tables.trips, tables.zones, 20)
    rows = (
        models.zone_demand_clusters(spark, scale)
        .join(profiles_df, "location_id")
        .collect()
    )
    points = np.array([row.profile for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.85 * np.square(points - points.mean(axis=0)).sum()
    )


def test_every_zone_with_enough_pickups_is_clustered(spark, folder):
    eligible_zones_sql = """
        SELECT pickup_location_id AS location_id, zone_name, count(pickup_datetime) AS trip_count
        FROM clean JOIN zone_lookup ON locationid = pickup_location_id
        GROUP BY ALL HAVING trip_count >= 20
    """
    clusters_df = models.zone_demand_clusters(spark, folder)
    assert_tables_equal(
        clusters_df.drop("cluster_id"),
        run_sql(with_shared_sql(eligible_zones_sql), folder),
    )


def test_clustering_avoids_empty_clusters_with_duplicate_profiles(spark):
    profiles_df = spark.range(54).selectExpr(
        "id", "array(double(greatest(id, 49)), 0D) AS profile"
    )
    assert set(values(with_clusters(profiles_df, 4, seed=0), "cluster_id")) == {
        0,
        1,
        2,
        3,
    }
    assert set(
        values(with_clusters(profiles_df.where("id <= 50"), 4, seed=0), "cluster_id")
    ) == {0, 1}


def test_anomaly_scoring_flags_only_injected_anomalies(spark):
    start = datetime(2024, 1, 10, 8)
    normal_trips = [
        make_trip(start + timedelta(days=n), minutes=9 + n % 4)
        | {"trip_distance": 1.9 + n % 3 / 10, "fare_amount": 11.0 + n % 3}
        for n in range(120)
    ]
    # Synthetic meter faults, all of which pass the static validation rules.
    anomalies = {
        "distance_for_route": make_trip(vendorid=11, trip_distance=60.0),
        "duration_for_distance": make_trip(vendorid=12, minutes=900),
        "fare_for_distance": make_trip(
            vendorid=13, fare_amount=400.0, total_amount=407.0
        ),
        "total_for_fare": make_trip(vendorid=14, total_amount=900.0),
    }
    scored_df = score_anomalies(
        frame(spark, [*normal_trips, *anomalies.values()]), zones(spark)
    )
    expected = [(trip["vendorid"], reason) for reason, trip in anomalies.items()]
    assert values(scored_df.where("is_anomaly"), "vendor_id", "main_reason") == expected


def test_every_clean_trip_gets_an_anomaly_score(spark, folder):
    scores = (
        models.trip_anomaly_scores(spark, folder).toArrow()["anomaly_score"].to_pandas()
    )
    assert len(scores) == query_clean_trips(folder, "count(*)", "true")[0][0].as_py()
    assert scores.between(0, 1e6).all()
