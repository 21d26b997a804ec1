"""Test that layers stay consistent with bronze and the rules across external loads and failures."""

from datetime import datetime
from pathlib import Path

import pytest

from farehouse import schemas
from farehouse.errors import CheckFailed
from farehouse.lake import Lake
from farehouse.lake.silver import SilverTable
from farehouse.lake.tables import LakeTables
from farehouse.lake.views import LABELLED_TRIPS, SILVER_TRIPS, Views
from farehouse.operators.cleaning import SILVER_COLUMNS
from farehouse.operators.rules import Limits
from farehouse.plans.daily_summary import DailySummary
from farehouse.plans.fact_table import FACT_TRIPS, build_fact_table
from farehouse.plans.ingest import ingest_month
from farehouse.plans.layers import (
    CLEAN_TRIPS,
    SILVER,
    build_lake_from_bronze,
    check_layers,
    rebuild_lake,
    refresh_layers,
)
from farehouse.plans.medallion import build_lake, publish_views
from farehouse.plans.reissues import apply_reissues, propagate_reissues
from farehouse.queries import analytics, audits, silver
from farehouse.sources.tables import Tables
from farehouse.streaming.silver import start_silver_stream, start_reissue_stream
from tests.building import LEGACY_TRIP_SCHEMA, file_of, frame, make_trip, values, write
from tests.comparing import assert_tables_equal
from tests.publishing import (
    SourceFileWriter,
    get_modification_times,
    list_parquet_files,
)


@pytest.fixture
def publisher(spark, tmp_path) -> SourceFileWriter:
    publisher = SourceFileWriter(spark, tmp_path / "source")
    publisher.publish_zones()
    publisher.publish(
        "2024-01",
        [make_trip(), make_trip(trip_distance=70.0), make_trip(fare_amount=700.0)],
    )
    publisher.publish("2025-02", [make_trip("2025-02-03"), make_trip("2024-12-31")])
    return publisher


@pytest.fixture
def built(spark, lake, publisher) -> Lake:
    build_lake(spark, str(publisher.folder), str(lake.root))
    return lake


def create_trip_reissues_df(spark, day: int, *trips: dict):
    rows = [row | {"published_at": datetime(2025, 1, day)} for row in trips]
    return frame(spark, rows, schemas.TRIP_REISSUES)


def write_external_dataset(root: Path) -> None:
    nested_path = root / "year=2024/month=01/trip-data/cab_tripdata_2024-01.parquet"
    write(nested_path, [make_trip()] * 3, schemas.TRIP)
    write(
        root / "year=2024/month=02/data.parquet",
        [make_trip(), make_trip("2025-01-01")],
        schemas.TRIP,
    )
    write(
        root / "year=2024/month=03/data.parquet",
        [make_trip(fare_amount=0.0)],
        schemas.TRIP,
    )
    (root / "year=2024/month=02/notes.txt").write_text("not data")


def test_source_file_is_derived_from_partition_path(spark, lake, tmp_path):
    write_external_dataset(tmp_path / "lake/bronze/trips")
    start_silver_stream(lake, LakeTables(lake)).awaitTermination()
    silver_df = lake.silver.read()
    assert values(silver_df.groupBy("source_file").count(), "source_file", "count") == [
        (file_of("2024-01"), 3),
        (file_of("2024-02"), 2),
        (file_of("2024-03"), 1),
    ]
    assert_tables_equal(
        silver_df.select(*SILVER_COLUMNS), silver.silver_trips(spark, str(lake.root))
    )
    assert silver.silver_file_year_validity(spark, str(lake.root)).dropna().count() == 3
    assert not audits.daily_volume_alerts(spark, str(lake.root)).isEmpty()


def test_build_from_external_bronze_preserves_source_and_is_incremental(
    spark, tmp_path
):
    external_dir = tmp_path / "foreign"
    lake_root = str(tmp_path / "lake")
    write_external_dataset(external_dir)
    mtimes_before = get_modification_times(external_dir)
    columns = ("file_month", "view_rows", "silver_rows", "other_year_rows", "gold_rows")
    expected = [("01", 3, 3, 0, 3), ("02", 2, 2, 1, 2), ("03", 1, 1, 0, 0)]
    assert (
        values(build_lake_from_bronze(spark, str(external_dir), lake_root), *columns)
        == expected
    )
    assert get_modification_times(external_dir) == mtimes_before

    lake = Lake(spark, lake_root)
    january_files = list_parquet_files(
        lake.silver.root / f"source_file={file_of('2024-01')}"
    )
    write(
        external_dir / "year=2024/month=03/late/deep/more.parquet",
        [make_trip()],
        schemas.TRIP,
    )
    expected[2] = ("03", 2, 2, 0, 1)
    assert (
        values(build_lake_from_bronze(spark, str(external_dir), lake_root), *columns)
        == expected
    )
    assert january_files < list_parquet_files(lake.silver.root)
    assert silver.silver_trips(spark, lake_root).count() == 7


def test_build_handles_partition_like_subdirectories_and_legacy_schema(spark, tmp_path):
    external_dir = tmp_path / "foreign"
    write_external_dataset(external_dir)
    write(
        external_dir / "year=2024/month=02/day=05/more.parquet",
        [make_trip()],
        schemas.TRIP,
    )
    write(
        external_dir / "year=2024/month=03/old/batch=1/more.parquet",
        [make_trip()],
        LEGACY_TRIP_SCHEMA,
    )
    write(
        external_dir / "year=2024/month=03/new/batch=2/more.parquet",
        [make_trip()],
        schemas.TRIP,
    )
    report_df = build_lake_from_bronze(spark, str(external_dir), str(tmp_path / "lake"))
    assert values(report_df, "file_month", "silver_rows") == [
        ("01", 3),
        ("02", 3),
        ("03", 3),
    ]


def test_check_layers_fails_for_month_missing_from_bronze(spark, built):
    refresh_layers(built, [SILVER])
    built.silver.replace_files(
        create_trip_reissues_df(spark, 1, make_trip(source_file=file_of("2030-01")))
    )
    with pytest.raises(CheckFailed, match="2030-01"):
        check_layers(built, [SILVER])


@pytest.mark.parametrize("persistent", [False, True])
def test_published_view_reads_legacy_schema_files_ingested_later(
    spark, built, publisher, persistent
):
    views = Views(spark, persistent)
    publish_views(built, views)
    publisher.publish("2023-12", [make_trip(passenger_count=2.5)], old_layout=True)
    ingest_month(built, publisher.source, "2023", "12")
    assert values(views.read(SILVER_TRIPS), "passenger_count") == [1, 1, 1, 1, 1, 2]


def test_ingest_does_not_affect_views_of_another_lake(
    spark, built, publisher, tmp_path
):
    publisher.publish("2023-12", [make_trip()], old_layout=True)
    ingest_month(
        Lake(spark, str(tmp_path / "lake-two")), publisher.source, "2023", "12"
    )
    assert Views(spark).read(SILVER_TRIPS).count() == 5


def test_rule_changes_propagate_to_tables_views_and_reports(spark, built):
    build_fact_table(built, built.bronze.read(), built.zones())
    DailySummary(built).rebuild(built.bronze.read())
    assert values(rebuild_lake(built), "file_month", "gold_rows") == [
        ("01", 2),
        ("02", 2),
    ]
    bronze_files = list_parquet_files(built.bronze.root)

    report_df = rebuild_lake(
        built, Limits(max_distance=50, max_fare=1000, year_rule="file")
    )
    flag_counts = values(report_df, "file_month", "invalid_trips", "outlier_trips")
    assert flag_counts == [("01", 0, 1), ("02", 1, 0)]
    gold_dfs = (built.gold(CLEAN_TRIPS).read(), built.gold(FACT_TRIPS).read())
    for trips_df in (*gold_dfs, Views(spark).read(LABELLED_TRIPS)):
        assert values(trips_df, "fare_amount") == [12, 12, 700]
    assert values(DailySummary(built).read(), "trip_count") == [1, 2]
    assert values(
        analytics.gold_monthly_kpis(spark, str(built.root)), "trip_count"
    ) == [1, 2]
    assert list_parquet_files(built.bronze.root) == bronze_files


def test_rule_config_rejects_invalid_values():
    for invalid_kwargs in (
        {"max_fare": float("nan")},
        {"max_distance": 0},
        {"year_rule": "any"},
    ):
        with pytest.raises(ValueError, match="limits"):
            Limits(**invalid_kwargs)


def test_reissue_without_clean_trips_clears_only_its_partition(spark, built):
    refresh_layers(built, [SILVER, FACT_TRIPS])
    fact_table = built.gold(FACT_TRIPS)
    february_files = {
        path for path in fact_table.read().inputFiles() if "2025-02" in path
    }
    propagate_reissues(
        built, create_trip_reissues_df(spark, 20, make_trip(fare_amount=0.0))
    )
    assert set(fact_table.read().inputFiles()) == february_files
    assert fact_table.superseded() == []

    files_before = list_parquet_files(built.root)
    propagate_reissues(built, create_trip_reissues_df(spark, 10, *[make_trip()] * 7))
    assert list_parquet_files(built.root) == files_before


def test_retry_completes_partially_propagated_reissue(spark, built, monkeypatch):
    def inject_failure(*_):
        raise RuntimeError("a stop made up for this test")

    layers = [SILVER, FACT_TRIPS]
    reissues_df = create_trip_reissues_df(spark, 20, make_trip())
    refresh_layers(built, layers)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(SilverTable, "replace_files", inject_failure)
        propagate_reissues(built, reissues_df)
    with pytest.raises(CheckFailed, match="disagree"):
        check_layers(built, layers)
    propagate_reissues(built, reissues_df)
    assert values(check_layers(built, layers), "silver_rows", "fact_rows") == [
        (1, 1),
        (2, 2),
    ]


def test_layers_built_after_reissue_ignore_stale_reissues(spark, built, tmp_path):
    apply_reissues(built, create_trip_reissues_df(spark, 20, make_trip(), make_trip()))
    start_silver_stream(built, LakeTables(built)).awaitTermination()
    summary = DailySummary(built)
    summary.rebuild(built.bronze.read())

    stale_df = create_trip_reissues_df(spark, 10, *[make_trip()] * 7)
    stale_df.write.parquet(str(tmp_path / "in/trip_reissues.parquet"))
    summary.refresh(stale_df)
    assert values(summary.read(), "trip_count") == [1, 1, 2]
    start_reissue_stream(built, Tables(spark, str(tmp_path / "in"))).awaitTermination()
    counts_df = built.silver.read().groupBy("published_at").count()
    assert values(counts_df, "published_at", "count") == [
        (None, 2),
        (datetime(2025, 1, 20), 2),
    ]
