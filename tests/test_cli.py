"""End-to-end tests for building, updating and querying a lake through the CLI."""

from datetime import datetime

import pytest

from farehouse import schemas
from farehouse.cli import main
from farehouse.operators.rules import Limits
from farehouse.plans.daily_summary import DailySummary
from farehouse.plans.fact_table import FACT_TRIPS
from tests.building import make_trip, values, write
from tests.publishing import SourceFileWriter


@pytest.fixture
def publisher(spark, tmp_path) -> SourceFileWriter:
    publisher = SourceFileWriter(spark, tmp_path / "source")
    publisher.publish_zones()
    for month in ("2024-01", "2024-02", "2024-03"):
        publisher.publish(month, [make_trip(f"{month}-10"), make_trip(fare_amount=0.0)])
    return publisher


@pytest.fixture
def load(spark, lake, publisher):
    """Provide a CLI runner that appends --source and --lake and returns the exit code."""
    path_args = ["--source", str(publisher.folder), "--lake", str(lake.root)]
    return lambda *args: main([*args, *path_args], spark)


def test_load_commands_report_failure_via_exit_code(lake, publisher, load):
    assert load("ingest", "2024-01") == 0
    assert (
        load("backfill", "2024-01", "--json", '[{"year": "2024", "month": "02"}]') == 0
    )
    assert (
        load("catch-up", "--start", "2024-02-28T06:00Z", "--end", "2024-04-02T06:00")
        == 1
    )
    publisher.publish("2024-04", [make_trip()])
    assert load("recover") == 0
    assert values(lake.bronze.manifest(), "file_month") == ["01", "02", "03", "04"]


def test_built_lake_supports_queries_and_reissues(
    spark, lake, publisher, load, tmp_path, capsys
):
    root = str(lake.root)
    assert load("build") == 0
    for table in ("fact", "daily"):
        assert main(["gold", table, "--lake", root], spark) == 0
    assert lake.gold(FACT_TRIPS).read().count() == 3

    reissue_rows = [make_trip(published_at=datetime(2025, 1, 1))] * 4
    write(
        publisher.folder / "trip_reissues.parquet", reissue_rows, schemas.TRIP_REISSUES
    )
    assert load("reissue") == 0
    assert values(DailySummary(lake).read(), "trip_count") == [1, 1, 4]
    assert lake.gold(FACT_TRIPS).read().count() == 6
    assert load("build") == 0
    assert main(["dashboard", "2024-01", "--lake", root], spark) == 0
    assert main(["superseded", "--lake", root], spark) == 0
    assert capsys.readouterr().out.count("/gold/daily_summary/version-") == 1

    statement = (
        "SELECT min(pickup_zone) || ' has ' || count(*) FROM gold_vw_labelled_trips"
    )
    assert main(["sql", statement, "--lake", root], spark) == 0
    assert "Pier has 6" in capsys.readouterr().out

    audit_path = str(tmp_path / "audit")
    assert (
        main(["query", "run_log_lake_audit", root, "--output", audit_path], spark) == 0
    )
    assert values(spark.read.parquet(audit_path), "verdict") == ["ok"] * 3


def test_output_option_writes_full_results(spark, lake, load, tmp_path):
    windows_path = str(tmp_path / "windows")
    numbers_path = str(tmp_path / "numbers")
    assert (
        load(
            "catch-up",
            "--end",
            "2024-03-01T06:00",
            "--hours",
            "12",
            "--output",
            windows_path,
        )
        == 0
    )
    assert load("build") == 0
    statement = "SELECT * FROM range(500)"
    assert (
        main(
            ["sql", statement, "--lake", str(lake.root), "--output", numbers_path],
            spark,
        )
        == 0
    )
    assert [
        spark.read.parquet(path).count() for path in (windows_path, numbers_path)
    ] == [120, 500]


def test_lake_persists_rule_config(spark, lake, load):
    lake_args = ["--lake", str(lake.root)]
    assert load("build", "--max-fare", "10") == 0
    assert spark.table("gold_vw_clean_trips").isEmpty()
    assert main(["silver", "--year-rule", "file", *lake_args], spark) == 0
    assert lake.limits() == Limits(max_fare=10, year_rule="file")
    assert lake.silver.read().filter("is_outlier = 1").count() == 3
    assert main(["rebuild", *lake_args], spark) == 0
    assert main(["adopt", str(lake.bronze.root), *lake_args], spark) == 0
    assert lake.silver.read().filter("is_outlier = 1").isEmpty()


def test_streams_populate_lake(spark, lake, load):
    assert main(["init", "--lake", str(lake.root)], spark) == 0
    assert load("stream", "landing") == load("stream", "totals") == 0
    assert main(["silver", "--lake", str(lake.root)], spark) == 0
    assert lake.silver.read().count() == 6
    assert (
        values(lake.gold("zone_months").read(), "pickup_zone", "trip_count")
        == [("Pier", 1)] * 3
    )


def test_run_calls_and_reissues_are_loaded_from_source(lake, publisher, load):
    def write_run_call(call_id: int, call_type: str) -> None:
        call = {
            "call_id": call_id,
            "call_type": call_type,
            "run_id": "a",
            "status": "FAILED",
        }
        path = publisher.folder / f"run_calls.parquet/{call_id}.parquet"
        write(
            path, [call | {"called_at": datetime(2025, 1, call_id)}], schemas.RUN_CALLS
        )

    write_run_call(2, "END")
    assert load("merge-calls") == 0
    write_run_call(1, "START")
    assert load("stream", "calls") == 0
    assert values(lake.run_log.read(), "log_id", "status") == [(1, "FAILED")]

    reissue_rows = [make_trip(published_at=datetime(2025, 1, 1))]
    write(
        publisher.folder / "trip_reissues.parquet", reissue_rows, schemas.TRIP_REISSUES
    )
    assert load("stream", "reissues") == 0
    assert lake.silver.read().count() == 1


def test_silver_succeeds_and_gold_fails_on_empty_lake(spark, lake):
    assert main(["silver", "--lake", str(lake.root)], spark) == 0
    assert main(["gold", "fact", "--lake", str(lake.root)], spark) == 1
