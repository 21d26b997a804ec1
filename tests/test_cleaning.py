from decimal import Decimal
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from farehouse.errors import CheckFailed
from farehouse.operators.cleaning import (
    IS_CLEAN_TRIP,
    filter_clean,
    filter_valid,
    to_silver,
)
from farehouse.operators.rules import (
    INVALID,
    OUTLIER,
    RULES,
    build_cleaning_rules,
    filter_by_effect,
)
from farehouse.queries.profiling import cleaning_rule_discovery
from farehouse.reports.quality import quality_breakdown
from farehouse.reports.rule_discovery import propose_rules
from farehouse.reports.verification import verify_silver
from farehouse.sources.tables import Tables
from tests.building import frame, make_trip, values
from tests.comparing import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (make_trip(), {"is_valid_trip": 1, "is_outlier": 0, "is_passenger_known": 1}),
        (
            make_trip(passenger_count=None),
            {"passenger_count": 0, "is_passenger_known": 0},
        ),
        (
            make_trip(passenger_count=256),
            {"passenger_count": 0, "is_passenger_known": 1},
        ),
        (make_trip(airport_fee=None, extra=None), {"airport_fee": 0, "extra": None}),
        (make_trip(tip_amount=-3.0), {"tip_amount": 0, "is_valid_trip": 1}),
        (make_trip(tip_amount=None), {"tip_amount": None}),
        (make_trip(trip_distance=0.0), {"is_valid_trip": 0, "is_outlier": 0}),
        (make_trip(trip_distance=100.0, fare_amount=500.0), {"is_outlier": 0}),
        (
            make_trip(trip_distance=100.004),
            {"trip_distance_miles": 100, "is_outlier": 1},
        ),
        (make_trip(trip_distance=nan), {"trip_distance_miles": None, "is_outlier": 1}),
        (make_trip(fare_amount=0.004), {"fare_amount": 0, "is_valid_trip": 1}),
        (make_trip(fare_amount=0.0), {"is_valid_trip": 0, "is_outlier": 0}),
        (
            make_trip(fare_amount=-1.005),
            {"fare_amount": Decimal("-1.01"), "is_outlier": 1},
        ),
        (make_trip(fare_amount=500.01), {"is_valid_trip": 1, "is_outlier": 1}),
        (make_trip(total_amount=0.0), {"is_valid_trip": 0}),
        (make_trip(total_amount=1e8), {"total_amount": None, "is_valid_trip": 1}),
        (make_trip(minutes=0), {"is_valid_trip": 0}),
        (make_trip("2023-12-31 23:59:59"), {"is_valid_trip": 0}),
        (make_trip("2024-01-01 00:00:00"), {"is_valid_trip": 1}),
        (
            make_trip(None, fare_amount=None),
            {"is_valid_trip": 1, "trip_duration_mins": None},
        ),
        (
            make_trip(vendorid=200, ratecodeid=-1),
            {"vendor_id": 200, "rate_code_id": None},
        ),
        (make_trip(store_and_fwd_flag=""), {"store_and_fwd_flag": " "}),
        (make_trip(store_and_fwd_flag="Éh"), {"store_and_fwd_flag": "É"}),
    ],
)
def test_silver_row(spark, raw, expected):
    row = to_silver(frame(spark, [raw])).first()
    assert {name: row[name] for name in expected} == expected


def test_thresholds_are_configurable(spark):
    raw_df = frame(spark, [make_trip("2023-06-01", trip_distance=30.0)])
    row = to_silver(
        raw_df, rules=build_cleaning_rules(first_year=2023, max_miles=25)
    ).first()
    assert (row.is_valid_trip, row.is_outlier) == (1, 1)


def test_pushdown_filters_match_silver_flags(spark, tmp_path):
    numbers = [None, nan, -inf, -0.0, 0.004, 100.0, 500.0, 500.5]
    times = [(None, 0), ("2023-12-31 23:59", 5), ("2024-01-01", 0), ("2024-01-01", 5)]
    rows = [
        make_trip(*time, trip_distance=distance, fare_amount=fare, total_amount=total)
        for time, distance, fare, total in product(times, numbers, numbers, numbers)
    ]
    frame(spark, rows).write.parquet(str(tmp_path / "trips"))
    raw_df = spark.read.parquet(str(tmp_path / "trips"))
    assert_tables_equal(
        to_silver(filter_clean(raw_df)), to_silver(raw_df).filter(IS_CLEAN_TRIP)
    )
    assert_tables_equal(
        to_silver(filter_valid(raw_df)), to_silver(raw_df).filter("is_valid_trip = 1")
    )


def test_breakdown_sorts_valid_then_non_outlier_trips_first(spark, sample_folder):
    rows = quality_breakdown(Tables(spark, sample_folder).trips).collect()
    assert [row[:2] for row in rows] == [(1, 0), (1, 1), (0, 0), (0, 1)]


@pytest.mark.parametrize(
    ("column", "value"),
    [("tip_amount", -1), ("airport_fee", None), ("trip_duration_mins", -1)],
)
def test_verification_rejects_uncleaned_silver(spark, column, value):
    silver_df = to_silver(frame(spark, [make_trip()]))
    with pytest.raises(CheckFailed):
        verify_silver(silver_df.withColumn(column, lit(value).cast("int")))


def test_discovery_finds_active_default_and_validity_rules(spark, sample_folder):
    rules_df = cleaning_rule_discovery(spark, sample_folder).filter(
        "in_force AND effect <> 'outlier'"
    )
    expected = {rule.test for rule in RULES if rule.effect != OUTLIER}
    assert set(values(rules_df, "condition")) == expected


@pytest.mark.parametrize("column", ["trip_distance", "fare_amount"])
def test_discovery_derives_threshold_from_99th_percentile(spark, sample_folder, column):
    p99 = run_sql(
        f"SELECT quantile_disc({column}, 0.99) FROM trip_records", sample_folder
    )
    threshold = next(
        n for n in (10, 20, 50, 100, 200, 500, 1000) if n >= 5 * p99[0][0].as_py()
    )
    rules_df = cleaning_rule_discovery(spark, sample_folder).filter(
        f"rule_name = 'high_{column}'"
    )
    assert values(rules_df, "condition") == [f"{column} > {threshold}"]


def test_discovered_rules_adapt_to_data_and_filter_anomalies(spark):
    typical_trips = [make_trip(trip_distance=1 + n / 200) for n in range(200)]
    raw_df = frame(
        spark, [*typical_trips, make_trip(trip_distance=11.0), make_trip("2030-01-01")]
    )
    rules = [proposal.as_rule(n) for n, proposal in enumerate(propose_rules(raw_df))]
    assert "trip_distance > 10" in [rule.test for rule in rules]
    assert filter_clean(
        raw_df, filter_by_effect(rules, INVALID, OUTLIER)
    ).count() == len(typical_trips)


def test_discovery_counts_rows_matching_each_condition(spark, folder):
    proposals = cleaning_rule_discovery(spark, folder).collect()
    count_exprs = [f"count_if({proposal.condition})" for proposal in proposals]
    counts = Tables(spark, folder).trips.selectExpr("count(1)", *count_exprs).first()
    assert [proposal.hit_count for proposal in proposals] == list(counts[1:])
