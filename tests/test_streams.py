"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from farehouse import schemas
from farehouse.lake.tables import LakeTables
from farehouse.lake.versions import VersionedTable
from farehouse.operators.editions import as_first_edition
from farehouse.operators.filing import filed_rows
from farehouse.queries import get_reference_sql, streams
from farehouse.queries.ingest import run_log_merge
from farehouse.sources.monthly_files import open_source
from farehouse.sources.tables import Tables
from farehouse.streaming import totals
from farehouse.streaming.landing import start_landing_stream, landing_report
from farehouse.streaming.run_log import start_run_log_stream
from farehouse.streaming.silver import start_silver_stream, start_reissue_stream
from tests.building import LEGACY_TRIP_SCHEMA, file_of, frame, make_trip, values, write
from tests.comparing import assert_tables_equal, run_sql
from tests.publishing import SourceFileWriter, list_parquet_files

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def tables(spark, awkward_folder) -> Tables:
    return Tables(spark, awkward_folder)


def fail_before_commit_and_restart(
    monkeypatch, start_stream, after_writes: int
) -> None:
    """Fail a stream between writing a micro-batch and committing it, then restart the stream."""
    completed_writes = []
    original_write = VersionedTable.write

    def write_then_fail(self, *args, **kwargs):
        completed_writes.append(original_write(self, *args, **kwargs))
        if len(completed_writes) == after_writes:
            raise RuntimeError("a stop made up for this test")
        return completed_writes[-1]

    monkeypatch.setattr(VersionedTable, "write", write_then_fail)
    with pytest.raises(StreamingQueryException):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


@pytest.mark.parametrize(
    ("position", "query"),
    [
        (0, streams.stream_daily_windows),
        (1, streams.stream_gold_zone_totals),
        (2, streams.stream_quality_monitor),
    ],
)
def test_aggregates_recover_from_failure_before_commit(
    lake, tables, monkeypatch, position, query
):
    aggregate = totals.build_streaming_aggregates(
        tables.trip_stream(**ONE_FILE_PER_TRIGGER), tables.zones
    )[position]
    fail_before_commit_and_restart(
        monkeypatch, lambda: aggregate.start(lake), after_writes=2
    )
    assert_tables_equal(
        aggregate.stored(lake), run_sql(get_reference_sql(query), tables.folder)
    )


def test_starting_stream_preserves_session_config(spark, lake, tables):
    start_landing_stream(lake, open_source(spark, tables.folder)).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_log_handles_late_calls_and_restart(lake, tables, monkeypatch):
    lake.run_log.create(tables.path("run_log"))
    calls_df = tables.stream("run_calls", **ONE_FILE_PER_TRIGGER)
    fail_before_commit_and_restart(
        monkeypatch, lambda: start_run_log_stream(lake, calls_df), after_writes=2
    )
    log_df = lake.run_log.read()
    expected = run_sql(get_reference_sql(run_log_merge), tables.folder)
    assert_tables_equal(
        log_df.drop("log_id", "call_id"), expected.drop_columns("log_id")
    )
    assert_tables_equal(log_df.select("log_id"), expected.select(["log_id"]))


def test_run_log_batches_are_append_only_until_merge(lake, tables):
    lake.run_log.create(tables.path("run_log"))
    start_run_log_stream(
        lake, tables.stream("run_calls", **ONE_FILE_PER_TRIGGER)
    ).awaitTermination()
    assert {path.parents[1].name for path in list_parquet_files(lake.root)} == {"calls"}
    assert lake.superseded() == []

    log_before = lake.run_log.read().toArrow()
    lake.run_log.merge(tables.read("run_calls"))
    lake.run_log.append(tables.read("run_calls").filter("call_id % 2 = 0"))
    assert_tables_equal(lake.run_log.read(), log_before)
    assert lake.run_log.read(assign_ids=False).count() == len(log_before)
    assert {folder.split("/")[-2] for folder in lake.superseded()} == {"calls"}


def test_aggregates_support_legacy_schema_files(spark, lake, tmp_path):
    publisher = SourceFileWriter(spark, tmp_path / "source")
    monitor = totals.quality_monitor(publisher.source.trip_stream())
    publisher.publish("2024-01", [make_trip()])
    monitor.start(lake).awaitTermination()
    publisher.publish(
        "2023-12",
        [make_trip(), make_trip(passenger_count=float("nan"))],
        old_layout=True,
    )
    publisher.publish("2024-02", [make_trip()] * 3)
    monitor.start(lake).awaitTermination()
    counts = values(monitor.stored(lake), "total_trips", "unknown_passenger")
    assert counts == [(1, 0), (2, 1), (3, 0)]


def test_landing_ingests_late_arriving_part_files(spark, lake, tmp_path):
    publisher = SourceFileWriter(spark, tmp_path / "source")
    for part_index, num_rows in enumerate((2, 3)):
        path = publisher.folder / file_of("2024-01") / f"{part_index}.parquet"
        write(path, [make_trip()] * num_rows, schemas.TRIP)
        start_landing_stream(lake, publisher.source).awaitTermination()
    report = values(landing_report(lake), "status", "source_rows", "bronze_rows")
    assert report == [("SUCCESS", 5, 5)]


def test_micro_batch_cleans_up_temporary_files(spark, lake, tables):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    start_run_log_stream(lake, tables.stream("run_calls")).awaitTermination()
    assert set(os.listdir(checkpoint_dir)) == entries_before
    assert not lake.run_log.read().isEmpty()


def test_landing_ingests_complete_months_when_part_files_span_batches(
    spark, lake, tables
):
    lake.run_log.create(tables.path("run_log"))
    start_landing_stream(
        lake, open_source(spark, tables.folder), **ONE_FILE_PER_TRIGGER
    ).awaitTermination()
    expected = run_sql(get_reference_sql(streams.stream_bronze_landing), tables.folder)
    assert_tables_equal(landing_report(lake), expected)


def test_landing_recovers_from_failure_and_ingests_files_with_old_mtimes(
    spark, lake, tmp_path, monkeypatch
):
    publisher = SourceFileWriter(spark, tmp_path / "source")
    publisher.publish("2024-02", [make_trip(), make_trip()])
    fail_before_commit_and_restart(
        monkeypatch,
        lambda: start_landing_stream(lake, publisher.source),
        after_writes=1,
    )
    publisher.publish("2023-12", [make_trip()], old_layout=True)
    os.utime(publisher.folder / file_of("2023-12"), (1e9, 1e9))
    start_landing_stream(lake, publisher.source).awaitTermination()
    assert values(
        landing_report(lake), "p_month", "status", "source_rows", "bronze_rows"
    ) == [
        ("02", "SUCCESS", 2, 2),
        ("12", "SUCCESS", 1, 1),
    ]


def test_silver_is_complete_when_part_files_span_batches(lake, tables):
    start_silver_stream(lake, tables, **ONE_FILE_PER_TRIGGER).awaitTermination()
    expected = run_sql(get_reference_sql(streams.stream_silver_trips), tables.folder)
    assert_tables_equal(lake.silver.read().drop("published_at"), expected)


def test_silver_stream_does_not_duplicate_reingested_month(spark, lake):
    def ingest_and_sync_silver(rows, schema=schemas.TRIP_RECORDS):
        lake.bronze.land(filed_rows(frame(spark, rows, schema)))
        start_silver_stream(lake, LakeTables(lake)).awaitTermination()
        return list_parquet_files(lake.silver.root)

    december_files = ingest_and_sync_silver(
        [make_trip(source_file=file_of("2023-12"))], LEGACY_TRIP_SCHEMA
    )
    ingest_and_sync_silver([make_trip()] * 5)
    silver_files = ingest_and_sync_silver([make_trip()] * 3)
    assert december_files < silver_files == ingest_and_sync_silver([])
    assert values(lake.silver.read().groupBy("source_file").count(), "count") == [1, 3]


def test_late_arriving_stale_reissue_is_ignored(spark, lake, tmp_path):
    def ingest_reissue(day: int, size: int) -> None:
        rows = [make_trip(published_at=datetime(2025, 1, day))] * size
        write(
            tmp_path / f"in/trip_reissues.parquet/{day}.parquet",
            rows,
            schemas.TRIP_REISSUES,
        )
        start_reissue_stream(
            lake, Tables(spark, str(tmp_path / "in"))
        ).awaitTermination()

    initial_trips = [*[make_trip()] * 9, make_trip(source_file=file_of("2024-02"))]
    lake.silver.replace_files(as_first_edition(frame(spark, initial_trips)))
    ingest_reissue(day=20, size=2)
    ingest_reissue(day=10, size=7)
    counts_df = lake.silver.read().groupBy("published_at").count()
    assert values(counts_df, "published_at", "count") == [
        (None, 1),
        (datetime(2025, 1, 20), 2),
    ]


def test_stream_with_processing_time_trigger_keeps_running(spark, lake, tmp_path):
    publisher = SourceFileWriter(spark, tmp_path / "source")
    monitor = totals.quality_monitor(publisher.source.trip_stream())
    stream = monitor.start(lake, every="200 milliseconds")
    try:
        for month, fare in (("2024-01", 12.0), ("2024-02", 0.0)):
            publisher.publish(month, [make_trip(fare_amount=fare)])
            stream.processAllAvailable()
    finally:
        stream.stop()
    alerts = values(monitor.stored(lake), "source_file", "alert")
    assert alerts == [(file_of("2024-01"), False), (file_of("2024-02"), True)]
