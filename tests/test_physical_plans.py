"""Test physical plan properties that determine whether the jobs scale."""

import io
import re
from contextlib import ExitStack, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from farehouse.lake.views import SILVER_TRIPS, Views
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.filing import filed_rows
from farehouse.operators.joins import join_lookup
from farehouse.queries import (
    discover_queries,
    analytics,
    audits,
    gold,
    models,
    monitoring,
    silver,
)
from farehouse.session import setting
from tests.building import frame, make_trip

# The JVM does not JIT-compile methods above this bytecode size, so they run over ten times slower.
HUGE_METHOD_LIMIT = 8_000

_REPORT_MODULES = {
    module.__name__ for module in (analytics, audits, models, monitoring, silver)
}
REPORT_QUERIES = [
    *(
        query
        for query in discover_queries().values()
        if query.__module__ in _REPORT_MODULES
    ),
    gold.gold_clean_trips,
    gold.gold_labelled_trips,
]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("query", REPORT_QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_cross_joins_python_udfs_and_huge_methods(
    spark, data_root, query
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = query(spark, str(data_root / "sf0.001"))
        plan = get_query_plan(result_df)
        codegen = get_query_plan(result_df, "codegen")
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))
    assert max(method_sizes, default=0) <= HUGE_METHOD_LIMIT


def collect_shuffle_sizes(df: DataFrame) -> list[tuple[int, int]]:
    """Execute ``df`` and return the (column count, row count) of each shuffle."""

    def find_shuffles(node) -> list[tuple[int, int]]:
        children = node.children()
        sizes = [
            size
            for n in range(children.size())
            for size in find_shuffles(children.apply(n))
        ]
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            sizes.append((node.output().size(), records_written))
        return sizes

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    ("query", "most_shuffled"),
    [
        (audits.duplicate_trip_rows, 1),
        (audits.fare_reversal_matching, 0.1),
        (silver.stratified_trip_sample, 0.25),
    ],
)
def test_wide_rows_are_shuffled_at_most_once(
    spark, data_root, monkeypatch, query, most_shuffled
):
    """Include intermediate writes, and disable auto-broadcast so small data can't hide shuffles."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def record_shuffles_and_write(writer: DataFrameWriter, path: str) -> None:
        shuffles.extend(collect_shuffle_sizes(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        shuffles.extend(collect_shuffle_sizes(query(spark, str(data_root / "sf0.1"))))
    trip_count = spark.read.parquet(
        str(data_root / "sf0.1/trip_records.parquet")
    ).count()
    assert (
        0
        < sum(num_rows for num_cols, num_rows in shuffles if num_cols > 5)
        <= most_shuffled * trip_count
    )


@pytest.mark.parametrize(("max_words", "most_passed"), [(1 << 20, 2_000), (1, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_passed
):
    bloom_filter = BloomFilter.of(spark.range(1_000), max_words)
    filtered_df = spark.range(100_000).filter(bloom_filter.might_contain("id"))
    assert filtered_df.filter("id < 1000").count() == 1_000
    assert filtered_df.count() <= most_passed


def test_gold_predicates_are_pushed_down(spark, sample_folder):
    pushed_filters = re.search(
        "PushedFilters: .*", get_query_plan(gold.gold_clean_trips(spark, sample_folder))
    )[0]
    assert "LessThanOrEqual(trip_distance,100.0)" in pushed_filters
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in pushed_filters


def test_report_prunes_unused_columns(spark, sample_folder):
    plan = get_query_plan(silver.silver_quality_breakdown(spark, sample_folder))
    assert re.findall(r"(\w+):(?:double|timestamp_ntz|bigint|string)", plan) == [
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
    ]


def test_labelling_uses_broadcast_joins_without_shuffle(spark, sample_folder):
    plan = get_query_plan(gold.gold_labelled_trips(spark, sample_folder), "simple")
    assert plan.count("BroadcastHashJoin") == 5
    assert "Exchange hashpartitioning" not in plan


def test_month_filter_on_view_prunes_partitions(spark, lake):
    lake.bronze.add(filed_rows(frame(spark, [make_trip()])))
    views = Views(spark)
    views.publish_silver(lake.bronze.select_sql())
    plan = get_query_plan(views.read(SILVER_TRIPS).filter("file_month = '02'"))
    assert re.search(r"PartitionFilters: .*month#\d+ = 02", plan)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    df = spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS n"
    )
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(setting(spark, key, value))
        joined_df = join_lookup(
            df, df.groupBy("key").agg(F.max("n").alias("most")), ["key"]
        )
        assert len(joined_df.collect()) == 150_000
    assert "skew=true" in get_query_plan(joined_df, "simple")
