"""Test lake storage, tables and views."""

import os
import shutil
import time
from datetime import date, datetime
from decimal import Decimal
from math import nan
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.errors import CheckFailed, require
from farehouse.functions.months import Month
from farehouse.lake import Lake
from farehouse.lake.locking import exclusive
from farehouse.lake.run_log import RunLog
from farehouse.lake.views import DIMENSION_VIEWS, LABELLED_TRIPS, SILVER_TRIPS, Views
from farehouse.operators.cleaning import clean_trips, to_silver
from farehouse.operators.dimensions import all_dimensions
from farehouse.operators.filing import filed_rows
from farehouse.operators.star import LABELLED_COLUMNS, check_join_cardinality
from farehouse.plans.daily_summary import DailySummary
from farehouse.plans.dashboard import DASHBOARD, GRAINS, refresh_dashboard
from farehouse.plans.fact_table import build_fact_table, check_keys
from farehouse.plans.ingest import build_month_requests
from farehouse.plans.medallion import publish_views
from farehouse.queries import get_reference_sql, with_shared_sql
from farehouse.queries.gold import gold_labelled_trips
from farehouse.queries.ingest import run_log_merge
from farehouse.reports.profiling import schema_report
from farehouse.reports.verification import verify_dimensions
from farehouse.sources import layouts
from farehouse.sources.tables import Tables
from farehouse.storage import scratch_folder
from tests.building import (
    LEGACY_TRIP_SCHEMA,
    file_of,
    frame,
    make_trip,
    values,
    write,
    make_zone_rows,
    zones,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.publishing import SourceFileWriter, list_parquet_files


def land(lake, rows, schema=schemas.TRIP_RECORDS):
    lake.bronze.land(filed_rows(frame(lake.spark, rows, schema)))


def test_bronze_read_prunes_other_month_partitions(lake):
    land(lake, [make_trip(), make_trip(source_file=file_of("2024-02"))])
    for path in list_parquet_files(lake.bronze.root / "year=2024/month=02"):
        path.write_text("deliberately corrupted for this test")
    assert lake.bronze.read([Month("2024", "01")]).count() == 1
    assert lake.bronze.read([Month("2030", "01")]).count() == 0
    with pytest.raises(CheckFailed, match="not readable"):
        lake.bronze.read()


def test_schema_report_handles_schema_drift_and_corrupt_files(spark, tmp_path):
    publisher = SourceFileWriter(spark, tmp_path / "source")
    publisher.publish("2024-01", [make_trip()])
    publisher.publish("2023-12", [make_trip(), make_trip()], old_layout=True)
    publisher.publish_garbage("2023-11")
    findings_df = schema_report(spark, [str(publisher.folder)]).filter(
        "verdict <> 'ok'"
    )
    assert values(findings_df, "verdict", "column_name", "found_type", "file_rows") == [
        ("missing", "airport_fee", None, 2),
        ("type_differs", "passenger_count", "double", 2),
        ("type_differs", "ratecodeid", "double", 2),
        ("type_differs", "vendorid", "int", 2),
        ("unreadable", None, None, None),
    ]


def test_schema_report_distinguishes_missing_from_all_null_columns(spark, tmp_path):
    schema_without_fee = StructType(
        [field for field in schemas.TRIP if field.name != "airport_fee"]
    )
    write(tmp_path / "lacks.parquet", [make_trip()] * 2, schema_without_fee)
    write(tmp_path / "nulls.parquet", [make_trip(airport_fee=None)], schemas.TRIP)
    findings_df = schema_report(spark, [str(tmp_path)])
    assert findings_df.count() == 2 * len(schemas.TRIP)
    assert findings_df.filter("verdict <> 'ok'").drop(
        "expected_type", "found_type"
    ).collect() == [("old", "lacks.parquet", "airport_fee", "missing", 2)]


def test_files_are_grouped_by_schema(spark, tmp_path):
    publisher = SourceFileWriter(spark, tmp_path / "my source")
    for month in ("2023-11", "2023-12", "2024-01", "2024-02"):
        publisher.publish(month, [make_trip()], old_layout=month < "2024")
    publisher.publish_garbage("2024-[03]")
    detected_layouts = layouts.find_layouts(spark, [str(publisher.folder)])
    assert [len(layout.patterns) for layout in detected_layouts] == [2, 2, 1]


def test_footer_merge_jobs_scale_with_schema_changes_not_file_count(
    spark, tmp_path, monkeypatch
):
    schema_merge_spy = Mock(wraps=layouts._merged_schema)
    monkeypatch.setattr(layouts, "_merged_schema", schema_merge_spy)
    for number in range(100, 228):
        write(tmp_path / f"{number}.parquet", [make_trip()])
    assert (
        len(layouts.find_layouts(spark, [str(tmp_path)]))
        == schema_merge_spy.call_count
        == 1
    )

    write(tmp_path / "0.parquet", [make_trip()], LEGACY_TRIP_SCHEMA)
    detected_layouts = layouts.find_layouts(spark, [str(tmp_path)])
    assert [len(layout.patterns) for layout in detected_layouts] == [1, 128]
    assert schema_merge_spy.call_count < 20


def test_bronze_reads_externally_written_files(spark, lake, tmp_path):
    for year, month in (("2023", "12"), ("2024", "01")):
        folder = tmp_path / f"lake/bronze/trips/year={year}/month={month}/copied"
        SourceFileWriter(spark, folder).publish(
            f"{year}-{month}", [make_trip()], old_layout=year == "2023"
        )
    SourceFileWriter(spark, tmp_path / "lake/bronze/trips/lookups").publish_zones()
    expected = [("01", file_of("2024-01"), 2), ("12", file_of("2023-12"), 2)]
    for bronze_df in (lake.bronze.read(), spark.sql(lake.bronze.select_sql())):
        assert values(bronze_df, "file_month", "source_file", "vendorid") == expected


@pytest.mark.parametrize("persistent", [False, True])
def test_views_handle_mixed_schemas_and_include_new_months(spark, lake, persistent):
    land(
        lake,
        [make_trip(source_file=file_of("2023-12"), passenger_count=nan)],
        LEGACY_TRIP_SCHEMA,
    )
    lake.zone_file.land(frame(spark, make_zone_rows(1), schemas.ZONE_LOOKUP))
    views = Views(spark, persistent)
    publish_views(lake, views)
    lake.zone_file.land(frame(spark, make_zone_rows(2), schemas.ZONE_LOOKUP))
    publish_views(lake, views)
    assert views.read(SILVER_TRIPS).count() == 1
    assert views.read(DIMENSION_VIEWS["location"]).dtypes[0] == (
        "location_id",
        "smallint",
    )

    land(lake, [make_trip()])
    labelled_df = spark.sql(f"SELECT * FROM {views.name(LABELLED_TRIPS)}")
    assert values(labelled_df, "file_month", "is_passenger_known", "dropoff_zone") == [
        ("01", 1, "Zone 2"),
        ("12", 0, "Zone 2"),
    ]


def test_view_reads_new_months_with_narrower_types_and_different_columns(spark, lake):
    views = Views(spark)
    views.publish_silver(lake.bronze.select_sql())
    drifted_df = (
        frame(spark, [make_trip(fare_amount=nan)])
        .withColumn("VendorID", col("vendorid").cast("int"))
        .withColumnRenamed("airport_fee", "some_new_fee")
    )
    lake.bronze.land(filed_rows(drifted_df))
    for silver_df in (views.read(SILVER_TRIPS), to_silver(lake.bronze.read())):
        assert values(silver_df, "vendor_id", "airport_fee", "is_outlier") == [
            (2, 0, 1)
        ]


def test_labelled_view_matches_reference_query(spark, lake, awkward_folder):
    reader = Tables(spark, awkward_folder)
    views = Views(spark)
    lake.bronze.add(filed_rows(reader.trips))
    lake.zone_file.land(reader.read("zone_lookup"))
    publish_views(lake, views)
    expected = run_sql(get_reference_sql(gold_labelled_trips), awkward_folder)
    assert_tables_equal(views.read(LABELLED_TRIPS).select(*LABELLED_COLUMNS), expected)


def test_duplicate_zones_are_rejected_to_prevent_join_fanout(spark, lake):
    with pytest.raises(CheckFailed, match="repeats"):
        lake.zone_file.land(frame(spark, 2 * make_zone_rows(2), schemas.ZONE_LOOKUP))
    dimensions_with_duplicates = all_dimensions(zones(spark).union(zones(spark)))
    with pytest.raises(CheckFailed, match="labelling"):
        check_join_cardinality(
            clean_trips(frame(spark, [make_trip()])), dimensions_with_duplicates
        )


def test_unexpected_dimension_row_count_is_logged(spark, caplog):
    verify_dimensions(all_dimensions(zones(spark)))
    assert "dimension location has 4 members; 265 are expected" in caplog.text


def test_table_is_unchanged_if_new_version_fails_validation(spark, lake):
    table = lake.gold("numbers")
    table.write(spark.range(3))
    first_version_path = table.current().folder
    with pytest.raises(CheckFailed):
        table.write(
            spark.range(5), check=lambda df: require(df.count() < 5, "too many")
        )
    assert table.read().count() == 3
    table.write(spark.range(4))
    assert (table.read().count(), table.superseded()) == (4, [first_version_path])


def test_copied_lake_reads_its_own_files(spark, lake, tmp_path):
    lake.gold("numbers").write(spark.range(3))
    lake_copy = Lake(
        spark, str(shutil.copytree(tmp_path / "lake", tmp_path / "backup"))
    )
    df = lake_copy.gold("numbers").read()
    assert df.count() == 3
    assert all("/backup/" in path for path in df.inputFiles())


def test_later_commit_fails_on_concurrent_write_conflict(spark, lake):
    table = lake.gold("numbers")
    with pytest.raises(FileExistsError):
        table.write(spark.range(1), check=lambda _: table.write(spark.range(2)))
    assert table.read().count() == 2


def test_expired_lease_does_not_block_lock_acquisition(lake, tmp_path):
    stale_lock = tmp_path / "lake/lock/claim-of-a-dead-job"
    stale_lock.parent.mkdir(parents=True)
    stale_lock.touch()
    os.utime(stale_lock, (time.time() - 60,) * 2)
    with exclusive(lake.root / "lock", lease_seconds=30):
        assert stale_lock.exists()


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert str(scratch_folder(spark, "test")).startswith(f"file:{checkpoint_dir}/")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_run_log_merge_is_idempotent(spark, lake, awkward_folder):
    reader = Tables(spark, awkward_folder)
    for _ in range(2):
        lake.run_log.create(reader.path("run_log"))
        lake.run_log.merge(reader.read("run_calls"))
    expected = run_sql(get_reference_sql(run_log_merge), awkward_folder)
    assert_tables_equal(lake.run_log.read().drop("call_id"), expected)


def test_log_ids_are_stable_when_pending_calls_are_merged(lake):
    run_log = RunLog(lake.root / "log", max_waiting=4)
    metric_exprs = ["0L AS files_written", "0L AS bytes_written"]
    outcome_exprs = ["'FAILED' AS status", *metric_exprs, "'' AS error_message"]
    for count, month in enumerate(["01", "02", "03"], start=1):
        runs_df = run_log.start(build_month_requests(lake, [("2024", month)]), "job")
        run_log.end(runs_df.selectExpr("run_id", *outcome_exprs))
        expected = [(n, f"0{n}", "FAILED") for n in range(1, count + 1)]
        assert values(run_log.read(), "log_id", "p_month", "status") == expected


def test_rebuild_replaces_fact_table(spark, lake):
    build_fact_table(
        lake, frame(spark, [make_trip("2024-05-01"), make_trip()]), zones(spark)
    )
    partition_dirs = {path.parent.name for path in list_parquet_files(lake.root)}
    assert partition_dirs == {f"source_file={file_of('2024-01')}"}
    fact_df = build_fact_table(
        lake, frame(spark, [make_trip(vendorid=7, pulocationid=9)]), zones(spark)
    )
    assert values(fact_df, "vendor_id", "pickup_location_id") == [(3, None)]
    with pytest.raises(CheckFailed, match="dropoff_location_id"):
        check_keys(fact_df, all_dimensions(zones(spark, count=1)))


def test_daily_summary_reflects_latest_reissue(spark, lake):
    def make_reissue(day: int, *trips: dict):
        rows = [row | {"published_at": datetime(2025, 1, day)} for row in trips]
        return frame(spark, rows, schemas.TRIP_REISSUES)

    summary = DailySummary(lake)
    late_trip = make_trip("2024-01-02", source_file=file_of("2024-02"))
    summary.rebuild(
        frame(spark, [make_trip("2024-01-01"), make_trip("2024-01-02"), late_trip])
    )
    summary.refresh(make_reissue(20, make_trip(fare_amount=0.0)))
    files_before = list_parquet_files(lake.root)
    summary.refresh(make_reissue(10, make_trip("2024-01-03")))
    assert summary.read().collect() == [(date(2024, 1, 2), 1, Decimal(19))]
    assert list_parquet_files(lake.root) == files_before


def test_every_dashboard_fact_covers_all_clean_trips(spark, lake, folder):
    reader = Tables(spark, folder)
    manifest_df = refresh_dashboard(lake, reader.trips, reader.zones)
    extracts = {row.extract: row for row in manifest_df.collect()}
    totals_sql = (
        "SELECT count(*) AS trip_count, sum(total_amount) AS revenue FROM clean"
    )
    (expected,) = run_sql(with_shared_sql(totals_sql), folder).to_pylist()

    release = lake.release(DASHBOARD)
    for name, grain in GRAINS.items():
        assert (extracts[name].trip_count or 0, extracts[name].revenue) == tuple(
            expected.values()
        )
        assert (
            release.read(name).select(*grain).distinct().count()
            == extracts[name].row_count
        )
    pickup_dates_df = release.read("fact_hours").select("pickup_date").dropna()
    assert pickup_dates_df.subtract(
        release.read("dim_date").select("calendar_date")
    ).isEmpty()


def test_dashboard_refresh_replaces_only_given_source_files(spark, lake):
    late_trip = make_trip("2024-01-02", pulocationid=9, source_file=file_of("2024-02"))
    refresh_dashboard(
        lake, frame(spark, [make_trip("2024-01-01"), late_trip]), zones(spark)
    )
    refresh_dashboard(
        lake, frame(spark, [make_trip("2024-01-02", pulocationid=9)]), zones(spark, 9)
    )
    zone_days_df = lake.release(DASHBOARD).read("fact_zone_days")
    assert values(
        zone_days_df, "pickup_date", "pickup_location_id", "trip_count", "revenue"
    ) == [(date(2024, 1, 2), 9, 2, Decimal(38))]
