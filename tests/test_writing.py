"""Test that writes partitioned by month or file do not buffer trips in memory, in any session."""

from contextlib import ExitStack

import pytest
from pyspark.errors import AnalysisException

from farehouse.lake.writing import MAX_OPEN_FILES, write_partitioned
from farehouse.queries import discover_queries, get_reference_sql
from farehouse.session import SharedSetting, setting
from tests.comparing import assert_tables_equal
from tests.task_memory import (
    MAX_FILE_WRITERS_KEY,
    assert_trips_written_without_buffering,
)

WRITING_QUERIES = [
    "stream_silver_trips",
    "bronze_month_scan",
    "medallion_end_to_end",
    "scheduled_daily_ingest",
    "silver_trips",
    "stream_reissued_months",
]


@pytest.mark.parametrize("name", WRITING_QUERIES)
def test_write_tasks_do_not_buffer_trips(spark, tmp_path, name):
    query = discover_queries()[name]
    assert_trips_written_without_buffering(
        spark, query, get_reference_sql(query), tmp_path
    )


def test_writes_all_rows_when_partitions_exceed_max_open_files(spark, tmp_path):
    num_partitions = MAX_OPEN_FILES + 6
    df = spark.range(0, 3 * num_partitions, 1, 1).selectExpr(
        "id", f"nullif(id % {num_partitions}, 0) AS key"
    )
    write_partitioned(df, str(tmp_path / "rows"), ["key"])
    assert_tables_equal(
        spark.read.schema(df.schema).parquet(str(tmp_path / "rows")), df
    )
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == num_partitions


def test_write_restores_session_config_on_success_and_failure(spark, tmp_path):
    df = spark.range(2).selectExpr("id", "id AS key")
    with setting(spark, MAX_FILE_WRITERS_KEY, "3"):
        write_partitioned(df, str(tmp_path / "rows"), ["key"])
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write_partitioned(df, str(tmp_path / "rows"), ["key"])
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"


def test_shared_setting_is_restored_after_last_overlapping_context_exits(spark):
    shared_setting = SharedSetting(MAX_FILE_WRITERS_KEY, "7")
    with setting(spark, MAX_FILE_WRITERS_KEY, "3"):
        with ExitStack() as stack:
            with shared_setting.held_in(spark):
                stack.enter_context(shared_setting.held_in(spark))
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "7"
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"
