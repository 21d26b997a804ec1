"""Test that jobs that number, sample or log rows are deterministic under stage retries."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import SparkContext

from farehouse.queries import ingest, silver
from farehouse.session import setting
from tests.comparing import assert_tables_equal


@contextmanager
def losing_shuffle_output(sc: SparkContext) -> Iterator[None]:
    """Unregister the only executor's shuffle output at exponentially increasing intervals."""
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc.getConf().get("spark.executor.id")
    stop_event = threading.Event()

    def remove_shuffle_output() -> None:
        delay_seconds = 0.05
        while not stop_event.wait(delay_seconds):
            map_output_tracker.removeOutputsOnExecutor(executor_id)
            delay_seconds *= 1.15

    with ThreadPoolExecutor() as pool:
        future = pool.submit(remove_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def has_retried_stage(sc: SparkContext, job_group: str) -> bool:
    status_tracker = sc.statusTracker()
    jobs = map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group))
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    return any(stage and stage.currentAttemptId for stage in stages)


@pytest.mark.parametrize(
    "query",
    [ingest.run_log_merge, ingest.backfill_months, silver.stratified_trip_sample],
)
def test_result_is_deterministic_under_stage_retries(spark, sample_folder, query):
    sc = spark.sparkContext
    expected = query(spark, sample_folder).toArrow()
    sc.setJobGroup(query.__name__, "runs that lose their shuffle output")
    for _ in range(10):
        with (
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
            losing_shuffle_output(sc),
        ):
            assert_tables_equal(query(spark, sample_folder), expected)
        if has_retried_stage(sc, query.__name__):
            return
    pytest.fail("no loss ever hit a running stage")
