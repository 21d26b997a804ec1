"""Test monthly file ingestion, including reruns, failures, concurrent jobs and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from farehouse import schemas
from farehouse.errors import CheckFailed
from farehouse.functions.months import Month
from farehouse.lake import Lake
from farehouse.lake.bronze import Bronze
from farehouse.operators.filing import filed_rows
from farehouse.operators.schedule import Schedule
from farehouse.plans.ingest import (
    backfill,
    catch_up,
    ingest_month,
    build_month_requests,
    recover,
)
from farehouse.plans.medallion import build_lake
from farehouse.plans.reissues import apply_reissues
from farehouse.queries import bronze, ingest
from farehouse.sources.monthly_files import open_source
from farehouse.sources.tables import Tables
from tests.building import file_of, frame, make_trip, values
from tests.comparing import assert_tables_equal, run_sql
from tests.publishing import SourceFileWriter, list_parquet_files

JANUARY, FEBRUARY, MARCH = (Month("2024", month) for month in ("01", "02", "03"))


@pytest.fixture
def publisher(spark, tmp_path) -> SourceFileWriter:
    """Create a source with three trips in the January file and two in the February file."""
    publisher = SourceFileWriter(spark, tmp_path / "source")
    publisher.publish("2024-01", [make_trip(), make_trip(), make_trip("2001-01-01")])
    publisher.publish("2024-02", [make_trip("2024-02-10"), make_trip(fare_amount=-1.0)])
    return publisher


def rows_per_month(lake: Lake) -> list[tuple[str, int]]:
    return values(lake.bronze.manifest(), "file_month", "row_count")


def inject_landing_failures(
    monkeypatch, failure_count: int, error: BaseException
) -> list:
    """Make the next ``failure_count`` landings raise ``error``. Return the list of all attempts."""
    attempts, original_land = [], Bronze.land

    def flaky_land(self, df):
        attempts.append(df)
        if len(attempts) <= failure_count:
            raise error
        original_land(self, df)

    monkeypatch.setattr(Bronze, "land", flaky_land)
    return attempts


def test_month_is_landed_logged_and_skipped_on_rerun(lake, publisher):
    first_result = ingest_month(lake, publisher.source, *JANUARY, day="05").first()
    files = list_parquet_files(lake.bronze.root / "year=2024/month=01")
    write_metrics = (len(files), sum(path.stat().st_size for path in files))
    assert first_result == ("2024", "01", "05", "SUCCESS", 3, *write_metrics, "NA")

    files_before = list_parquet_files(lake.root)
    rerun_result = ingest_month(lake, publisher.source, *JANUARY, day="06").first()
    assert rerun_result == ("2024", "01", "06", "SKIPPED", 0, 0, 0, None)
    assert list_parquet_files(lake.root) == files_before

    (run,) = lake.run_log.read().collect()
    assert (run.log_id, run.status) == (1, "SUCCESS")
    assert (run.files_written, run.bytes_written) == write_metrics
    now = datetime.now(UTC).replace(tzinfo=None)
    assert now - timedelta(minutes=10) < run.start_time < run.end_time < now


def test_empty_source_file_fails_despite_stale_bronze_rows(spark, lake, publisher):
    lake.bronze.add(filed_rows(frame(spark, [make_trip(source_file=MARCH.file_name)])))
    publisher.publish("2024-03", [])
    assert ingest_month(lake, publisher.source, *MARCH).first().status == "FAILED"


def test_requests_over_limit_are_pruned_to_existing_files(lake, publisher):
    requests_df = build_month_requests(lake, [JANUARY, MARCH, ("9999", "99")])
    assert publisher.source.worth_reading(requests_df, max_listed=2) == [JANUARY]


def test_concurrent_jobs_ingest_month_once(lake, publisher):
    def run_ingest(day: str) -> str:
        return ingest_month(lake, publisher.source, *JANUARY, day).first().status

    with ThreadPoolExecutor() as pool:
        assert sorted(pool.map(run_ingest, ["01", "02", "03"])) == [
            "SKIPPED",
            "SKIPPED",
            "SUCCESS",
        ]
    assert lake.run_log.read().count() == 1


def test_restarted_schedule_loads_only_missing_months(lake, publisher):
    start = datetime(2024, 1, 30, 6)
    catch_up(lake, publisher.source, Schedule(start, datetime(2024, 2, 1, 6)))
    windows_df = catch_up(
        lake, publisher.source, Schedule(start, datetime(2024, 3, 3, 6))
    )
    assert values(
        windows_df.filter("status <> 'SKIPPED'"), "p_month", "p_day", "status"
    ) == [
        ("02", "01", "SUCCESS"),
        ("03", "01", "FAILED"),
        ("03", "02", "FAILED"),
    ]
    failures_df = lake.run_log.read().filter(
        "status = 'FAILED' AND error_message <> ''"
    )
    assert values(failures_df, "p_month", "p_day") == [("03", "01"), ("03", "02")]
    assert rows_per_month(lake) == [("01", 3), ("02", 2)]


def test_recovery_overwrites_only_partially_written_months(
    spark, lake, publisher, monkeypatch
):
    publisher.publish("2024-03", [make_trip()])
    ingest_month(lake, publisher.source, *JANUARY)
    january_files = list_parquet_files(lake.bronze.root)
    inject_landing_failures(monkeypatch, 1, KeyboardInterrupt())
    with pytest.raises(KeyboardInterrupt):
        ingest_month(lake, publisher.source, *FEBRUARY)
    lake.bronze.add(
        filed_rows(frame(spark, [make_trip(source_file=FEBRUARY.file_name)] * 5))
    )

    assert values(recover(lake, publisher.source), "p_month", "status") == [
        ("02", "SUCCESS")
    ]
    assert recover(lake, publisher.source).isEmpty()
    assert rows_per_month(lake) == [("01", 3), ("02", 2)]
    assert january_files < list_parquet_files(lake.bronze.root)
    assert values(lake.run_log.read().filter("p_month = '02'"), "status") == [
        "RUNNING",
        "SUCCESS",
    ]


def test_reissues_are_order_independent_and_idempotent(spark, lake, publisher):
    def make_reissue(month: str, day: int, size: int):
        row = make_trip(source_file=file_of(month), published_at=datetime(2025, 1, day))
        return frame(spark, [row] * size, schemas.TRIP_REISSUES)

    backfill(lake, publisher.source, [JANUARY, FEBRUARY])
    february_files = list_parquet_files(lake.bronze.root / "year=2024/month=02")
    apply_reissues(
        lake,
        make_reissue("2024-01", 20, size=1).union(make_reissue("2024-03", 5, size=4)),
    )
    files = list_parquet_files(lake.bronze.root)
    apply_reissues(
        lake,
        make_reissue("2024-01", 10, size=7).union(make_reissue("2024-03", 5, size=4)),
    )

    assert rows_per_month(lake) == [("01", 1), ("02", 2), ("03", 4)]
    assert february_files < files == list_parquet_files(lake.bronze.root)
    reissue_runs_df = lake.run_log.read().filter("pipeline_name = 'reissue'")
    assert values(reissue_runs_df, "p_month", "status") == [
        ("01", "SUCCESS"),
        ("03", "SUCCESS"),
    ]


def test_build_lake_is_idempotent(spark, lake, publisher):
    publisher.publish_zones()
    publisher.publish("2023-12", [make_trip("2023-12-05")], old_layout=True)
    first_result_df = build_lake(spark, str(publisher.folder), str(lake.root))
    assert values(
        first_result_df, "file_month", "source_rows", "excluded_rows", "gold_zoned_rows"
    ) == [
        ("01", 3, 1, 2),
        ("02", 2, 1, 1),
        ("12", 1, 1, 0),
    ]
    assert_tables_equal(
        build_lake(spark, str(publisher.folder), str(lake.root)), first_result_df
    )
    assert lake.run_log.read().count() == 3


def test_build_lake_scans_source_twice(spark, lake, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    rows_read = spark.sparkContext.accumulator(0)
    trips_df = Tables(spark, folder).trips

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Tables, "trips", trips_df.mapInArrow(count_rows, trips_df.schema)
    )
    build_lake(spark, folder, str(lake.root))
    assert rows_read.value == 2 * trips_df.count()


def test_build_lake_fails_if_bronze_has_rows_missing_from_source(
    spark, lake, publisher
):
    publisher.publish_zones()
    ingest_month(lake, publisher.source, *JANUARY)
    lake.bronze.add(filed_rows(frame(spark, [make_trip()])))
    with pytest.raises(CheckFailed, match="disagree"):
        build_lake(spark, str(publisher.folder), str(lake.root))


def test_source_supports_file_name_prefix(spark, lake, publisher):
    Path(publisher.folder, JANUARY.file_name).rename(
        publisher.folder / f"blue_{JANUARY.file_name}"
    )
    source = open_source(spark, str(publisher.folder), prefix="blue_")
    assert source.months() == [JANUARY]
    assert ingest_month(lake, source, *JANUARY).first().rows_landed == 3


def test_ingest_from_table_respects_existing_run_log(spark, sample_folder):
    count_sql = (
        f"SELECT count(*) FROM trip_records WHERE source_file = '{file_of('2026-01')}'"
    )
    new_month_result = ingest.ingest_month(spark, sample_folder, "2026", "01").first()
    assert new_month_result[3:5] == (
        "SUCCESS",
        run_sql(count_sql, sample_folder)[0][0].as_py(),
    )
    assert (
        ingest.ingest_month(spark, sample_folder, *JANUARY).first().status == "SKIPPED"
    )
