"""Test sampling and approximate aggregations against exact results."""

from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from farehouse.operators.cleaning import to_silver
from farehouse.operators.sampling import stratified_sample
from farehouse.queries.profiling import approx_column_quantiles, approx_distinct_profile
from farehouse.queries.silver import stratified_trip_sample
from farehouse.schemas import TRIP_COLUMNS
from farehouse.sources.tables import Tables
from tests.building import values
from tests.comparing import run_sql

STRATA_COLUMNS = ["source_file", "is_valid_trip", "is_outlier"]


def test_sample_draws_one_percent_of_every_stratum(spark, folder):
    sample_df = stratified_trip_sample(spark, folder)
    unweighted_df = sample_df.drop("weight")
    silver_df = to_silver(Tables(spark, folder).trips, keep=["source_file"]).select(
        *unweighted_df.columns
    )
    assert unweighted_df.exceptAll(silver_df).isEmpty()

    sizes = {
        row[:3]: row[3] for row in silver_df.groupBy(*STRATA_COLUMNS).count().collect()
    }
    totals = (
        sample_df.groupBy(*STRATA_COLUMNS).agg(count("*"), F.sum("weight")).collect()
    )
    assert {row[:3]: row[3] for row in totals} == {
        key: ceil(n / 100) for key, n in sizes.items()
    }
    assert {row[:3]: row[4] for row in totals} == pytest.approx(sizes)


@pytest.fixture
def lopsided(spark):
    """Return 30,000 rows skewed across two strata, with the value -1 in every third row."""
    return spark.range(30_000).selectExpr(
        "id < 300 AS stratum", "IF(id % 3 = 0, -1, id) AS value"
    )


def test_sample_depends_only_on_seed(lopsided):
    def collect_sample(df, seed, **kwargs):
        return values(
            stratified_sample(df, ["stratum"], 100, seed, **kwargs), "stratum", "value"
        )

    baseline = collect_sample(lopsided, 42)
    assert (
        collect_sample(lopsided.repartition(5).orderBy(desc("value")), 42) == baseline
    )
    # Zero margin leaves a stratum with too few candidates; small tasks split up duplicate rows.
    assert collect_sample(lopsided, 42, margin=0, rows_per_task=50) == baseline
    assert collect_sample(lopsided, 43) != baseline


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(lopsided):
    sampled = np.array(
        values(stratified_sample(lopsided, ["stratum"], 10, 42), "value")
    )
    assert np.mean(sampled == -1) == pytest.approx(1 / 3, abs=0.03)
    assert np.mean(sampled[sampled >= 0]) == pytest.approx(15_000, rel=0.05)


def test_quantile_estimates_are_within_rank_tolerance(spark, folder):
    trips_pdf = run_sql("SELECT * FROM trip_records", folder).to_pandas()
    estimates = approx_column_quantiles(spark, folder).collect()
    assert len(estimates) == 28
    for column, per_mille, value_count, estimate in estimates:
        finite = trips_pdf[column][np.isfinite(trips_pdf[column])].to_numpy()
        assert value_count == len(finite)
        if not value_count:
            assert estimate is None
            continue
        assert estimate in finite
        assert (finite < estimate).sum() <= (
            per_mille / 1000 + 0.0005
        ) * value_count + 1
        assert (finite <= estimate).sum() >= (
            per_mille / 1000 - 0.0005
        ) * value_count - 1


def test_distinct_estimates_are_within_five_percent(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"SELECT source_file, '{name}' AS name, count({name}) AS n, count(DISTINCT {name}) AS d "
        "FROM trip_records GROUP BY ROLLUP (source_file)"
        for name in TRIP_COLUMNS
    )
    exact_rows = run_sql(exact_sql, folder).to_pylist()
    expected = {(row["source_file"], row["name"]): row for row in exact_rows}
    profile_df = approx_distinct_profile(spark, folder)
    for source_file, name, value_count, estimate in profile_df.collect():
        exact_counts = expected.pop((source_file, name))
        assert value_count == exact_counts["n"]
        assert (estimate == 0) == (value_count == 0)
        assert estimate == pytest.approx(exact_counts["d"], rel=0.05)
    assert not expected
