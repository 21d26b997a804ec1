"""Check the execution memory of tasks that write trips. All trips and runs here are synthetic."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.session import setting
from tests.building import LEGACY_TRIP_SCHEMA, file_of, make_trip, write, make_zone_rows
from tests.comparing import assert_tables_equal, run_sql

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Exceeds the row count of any control table, so records written identifies trip-writing tasks.
_TRIPS_PER_MONTH = 100


def assert_trips_written_without_buffering(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    reference_sql: str,
    folder: Path,
) -> None:
    """Assert that ``query`` matches ``reference_sql`` and no task buffers the trips it writes.

    The query runs with Spark's default for concurrent file writers and auto-broadcast disabled.
    """
    tables_folder = folder / "tables"
    _write_interleaved_month_tables(tables_folder)
    with (
        setting(spark, MAX_FILE_WRITERS_KEY, "0"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        _capture_task_metrics(spark, folder / "events") as task_metrics,
    ):
        result_df = query(spark, str(tables_folder))
    peak_memory_bytes = {
        metrics["Peak On Heap Execution Memory"]
        for metrics in task_metrics
        if metrics["Output Metrics"]["Records Written"] >= _TRIPS_PER_MONTH
    }
    assert peak_memory_bytes == {
        0
    }, f"the tasks that wrote trips held {peak_memory_bytes} bytes"
    assert_tables_equal(result_df, run_sql(reference_sql, str(tables_folder)))


def _write_interleaved_month_tables(folder: Path) -> None:
    """Write raw tables in which consecutive trips belong to different months."""

    def make_trips(months: Sequence[str], **overrides) -> list[dict]:
        monthly_trips = [
            make_trip(f"{month}-10", source_file=file_of(month), **overrides)
            for month in months
        ]
        return monthly_trips * _TRIPS_PER_MONTH

    months = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
    runs = [
        {"log_id": n, "p_year": "2024", "p_month": f"{n:02d}", "status": status}
        for n, status in enumerate(["SUCCESS", "FAILED", "RUNNING"], 1)
    ]
    reissues = make_trips(
        months[:2], published_at=datetime(2026, 1, 1), total_amount=20.0
    )
    write(folder / "trip_records.parquet", make_trips(months))
    write(
        folder / "trip_records_old.parquet",
        make_trips(["2023-11", "2023-12"]),
        LEGACY_TRIP_SCHEMA,
    )
    write(folder / "trip_reissues.parquet", reissues, schemas.TRIP_REISSUES)
    write(folder / "zone_lookup.parquet", make_zone_rows(4), schemas.ZONE_LOOKUP)
    write(folder / "run_log.parquet", runs, schemas.RUN_LOG)
    write(folder / "run_calls.parquet", [], schemas.RUN_CALLS)
    write(folder / "backfill_requests.parquet", [], schemas.BACKFILL_REQUESTS)
    write(folder / "lake_files.parquet", [], schemas.LAKE_FILES)


@contextmanager
def _capture_task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled with per-task metrics from the event log when the block exits."""
    folder.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    task_metrics: list[dict] = []
    try:
        yield task_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_text().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
