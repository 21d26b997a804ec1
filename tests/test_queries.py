"""Test every query that has reference SQL against it, on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from farehouse import queries
from farehouse.operators.filing import filed_rows
from farehouse.queries import (
    Query,
    discover_queries,
    bronze,
    gold,
    get_reference_sql,
    profiling,
    silver,
)
from farehouse.sources.tables import Tables
from tests.building import file_of, values
from tests.comparing import assert_tables_equal, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def query(request) -> Query:
    return QUERIES_WITH_SQL[request.param]


@pytest.fixture(scope="module")
def results(
    spark, query, sample_folder, awkward_folder, empty_folder
) -> dict[str, Future]:
    """Run the query on each input folder, using separate sessions to allow concurrent runs."""

    def run_query(folder: str) -> pa.Table:
        return query(spark.newSession(), folder).toArrow()

    folders = (sample_folder, awkward_folder, empty_folder)
    with ThreadPoolExecutor() as pool:
        return {folder: pool.submit(run_query, folder) for folder in folders}


def test_query_matches_reference_sql(query, results, folder):
    assert_tables_equal(
        results[folder].result(), run_sql(get_reference_sql(query), folder)
    )


@pytest.mark.parametrize(
    ("preview", "whole", "count"),
    [
        (bronze.bronze_preview, lambda spark, folder: Tables(spark, folder).trips, 5),
        (silver.silver_preview, silver.silver_trips, 100),
        (gold.gold_labelled_preview, gold.gold_labelled_trips, 100),
    ],
    ids=["bronze", "silver", "gold"],
)
def test_preview_is_subset_of_layer(spark, awkward_folder, preview, whole, count):
    preview_df = preview(spark, awkward_folder)
    assert preview_df.count() == count
    assert preview_df.exceptAll(whole(spark, awkward_folder)).isEmpty()


def test_first_locations_are_sorted_by_rank(spark, sample_folder):
    rows = gold.gold_first_locations(spark, sample_folder).collect()
    assert [row.location_rank for row in rows] == list(range(1, 11))


def test_profile_report_filters_by_month(spark, sample_folder):
    month_df = profiling.bronze_profile_report(spark, sample_folder, month="2024-02")
    all_months_df = profiling.bronze_profile_report(spark, sample_folder)
    assert values(month_df, "source_file") == [file_of("2024-02")]
    assert_tables_equal(
        month_df, all_months_df.filter(all_months_df.source_file == file_of("2024-02"))
    )


@pytest.mark.parametrize(
    "report",
    [
        silver.silver_trips,
        silver.silver_verification_report,
        bronze.bronze_month_scan,
        profiling.bronze_profile_report,
        gold.gold_dimensions,
        gold.gold_labelled_trips,
    ],
)
def test_report_on_lake_matches_reference_sql_on_raw_tables(
    spark, lake, awkward_folder, report
):
    tables = Tables(spark, awkward_folder)
    lake.bronze.add(filed_rows(tables.trips))
    lake.zone_file.land(tables.read("zone_lookup"))
    assert_tables_equal(
        report(spark, str(lake.root)),
        run_sql(get_reference_sql(report), awkward_folder),
    )
