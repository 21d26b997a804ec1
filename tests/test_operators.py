"""Test generic operators against brute-force results, below and above each size threshold."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from farehouse.operators.clipping import clip_columns
from farehouse.operators.cumulative import with_row_number, cumulative_aggregate
from farehouse.operators.frames import create_local_df, cache_eagerly
from farehouse.operators.intervals import compute_daily_peaks
from farehouse.operators.joins import join_lookup, filter_by_keys
from farehouse.operators.quantiles import compute_exact_quantiles
from farehouse.operators.schedule import DAILY_SCHEDULE, Schedule
from farehouse.queries import with_shared_sql
from farehouse.queries.silver import outlier_limits_by_clipping
from farehouse.session import setting
from tests.building import values
from tests.comparing import run_sql


def test_cumulative_sum_carries_across_buckets(spark):
    rng = random.Random(0)
    group_sizes = {"a": 90, "b": 3}
    amounts = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, n, amount) for key in amounts for n, amount in enumerate(amounts[key])
    ]
    df = create_local_df(spark, rows, "key string, n int, amount bigint")
    totals_df = cumulative_aggregate(
        df, "amount", F.sum, ["key"], ["n"], section=expr("n DIV 7")
    )
    expected = [
        (key, *pair) for key in amounts for pair in enumerate(accumulate(amounts[key]))
    ]
    assert values(totals_df, "key", "n", "amount") == expected


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5_000).selectExpr("id % 3 AS tied", "xxhash64(id) AS unique_id")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = with_row_number(df, "n", ["tied", "unique_id"])
    assert [row[-1] for row in values(numbered_df, "tied", "unique_id", "n")] == list(
        range(1, 5_001)
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randint(0, 12) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [(key, value) for key in groups for value in [*groups[key], None]]
    df = create_local_df(spark, rows, "key int, value int")
    for method in ("linear", "lower"):
        actual_df = compute_exact_quantiles(
            df, ["key"], "value", {"q": Fraction(9, 10)}, method == "linear"
        )
        expected = {
            key: np.quantile(group, 0.9, method=method) for key, group in groups.items()
        }
        assert dict(values(actual_df, "key", "q")) == pytest.approx(expected)


def test_join_lookup_does_not_match_null_keys(spark):
    df = create_local_df(spark, [("a", "1"), ("a", None)], "x string, y string")
    joined_df = join_lookup(df, df.withColumn("found", lit(True)), ["x", "y"])
    assert values(joined_df, "y", "found") == [(None, None), ("1", True)]


@pytest.mark.parametrize("limit", [0, 100])
def test_key_filtering_and_caching_are_consistent_across_size_thresholds(spark, limit):
    df = create_local_df(
        spark, 2 * list(product("abc", [1, 2, None])), "name string, n int"
    )
    keys_df = create_local_df(
        spark, [("a", 1), ("b", 2), ("c", None), ("d", 1)], df.schema
    )
    filtered_df = filter_by_keys(df, cache_eagerly(keys_df, "keys", limit), limit)
    assert values(filtered_df, "name", "n") == [("a", 1), ("a", 1), ("b", 2), ("b", 2)]


def test_daily_peaks_match_brute_force_half_hourly_counts(spark):
    rng = random.Random(0)
    timestamps = [
        datetime(2024, 3, 1) + timedelta(minutes=30 * n) for n in range(48 * 50)
    ]
    start_indices = [
        rng.choice([48 * rng.randrange(40), rng.randrange(48 * 40)]) for _ in range(60)
    ]
    intervals = [
        (timestamps[n], timestamps[n + rng.choice([0, 1, 1, 2, 48, 96, 200])])
        for n in start_indices
    ]

    expected = {}
    for timestamp in timestamps:
        active_count = sum(start <= timestamp < end for start, end in intervals)
        if active_count > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = (active_count, timestamp)
    df = create_local_df(
        spark, [*intervals, (timestamps[0], None)], "a timestamp_ntz, b timestamp_ntz"
    )
    assert {
        day: tuple(peak) for day, *peak in compute_daily_peaks(df, "a", "b").collect()
    } == expected


def compute_expected_clipping(samples: list) -> tuple[int, list]:
    """Run exact 4-sigma clipping; return how many iterations dropped values, and the inliers."""
    value_counts, iterations = Counter(map(Fraction, samples)), 0
    while True:
        mean = (
            sum(value * count for value, count in value_counts.items())
            / value_counts.total()
        )
        variance = (
            sum((value - mean) ** 2 * count for value, count in value_counts.items())
            / value_counts.total()
        )
        inlier_counts = Counter(
            {
                v: count
                for v, count in value_counts.items()
                if (v - mean) ** 2 <= 16 * variance
            }
        )
        if inlier_counts == value_counts:
            return iterations, [float(value) for value in value_counts.elements()]
        value_counts, iterations = inlier_counts, iterations + 1


def test_clipping_is_exact(spark):
    columns = {
        "tailed": [n % 7 for n in range(64)] + [40, 300, -9_000, 9_999_999_999],
        # The last values are exactly four standard deviations from the mean and are not clipped.
        "on_the_limit": [0] * 64 + [17] * 4,
        "constant": [5] * 68,
        "absent": [None] * 68,
    }
    schema = ", ".join(f"{name} bigint" for name in columns)
    df = create_local_df(spark, zip(*columns.values(), strict=True), schema)
    results = clip_columns(df, list(columns), 4)

    assert list(results) == ["tailed", "on_the_limit", "constant"]
    assert results["on_the_limit"].dropped == 0
    for name, result in results.items():
        iterations, inliers = compute_expected_clipping(columns[name])
        assert (result.steps, result.kept.size, result.kept.total) == (
            iterations,
            len(inliers),
            sum(inliers),
        )


def test_outlier_limits_match_reference_sigma_clipping(spark, folder):
    valid_trips = run_sql(
        with_shared_sql("SELECT * FROM silver WHERE is_valid_trip = 1"), folder
    )
    actual = {
        name: stats
        for name, *stats in outlier_limits_by_clipping(spark, folder).collect()
    }
    for name in ("fare_amount", "trip_distance_miles", "trip_duration_mins"):
        samples = valid_trips[name].drop_null().to_pylist()
        if samples:
            iterations, inliers = compute_expected_clipping(samples)
            mean, stddev = np.mean(inliers), np.std(inliers)
            expected = [
                iterations,
                len(inliers),
                len(samples) - len(inliers),
                mean,
                stddev,
                mean + 4 * stddev,
            ]
            assert actual.pop(name) == pytest.approx(expected, rel=1e-9)
    assert not actual


def test_schedule_includes_only_complete_windows(spark):
    assert DAILY_SCHEDULE.windows(spark).count() == 730
    schedule = Schedule(
        datetime(2024, 1, 31, 18), datetime(2024, 2, 1, 23), timedelta(hours=12)
    )
    assert values(schedule.windows(spark), "p_month", "p_day") == [
        ("01", "31"),
        ("02", "01"),
    ]
    with pytest.raises(ValueError, match="positive"):
        Schedule(schedule.start, schedule.end, timedelta(0))
