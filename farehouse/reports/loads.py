"""Monthly load status reports from the run log, and reconciliation against the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    expr,
    last_day,
    max_by,
    min_by,
    regexp_extract,
)

from farehouse.functions.aggregates import count_where, row_count
from farehouse.functions.months import (
    FILE_SUFFIX,
    RUN_MONTH_COLUMNS,
    file_month_start,
    requested_file_name,
    with_file_month,
)
from farehouse.functions.predicates import all_not_null_sql
from farehouse.functions.times import day_of, elapsed_seconds
from farehouse.lake.folders import TRIPS_FOLDER
from farehouse.operators.picking import get_first_per_key
from farehouse.operators.runs import (
    IS_SUCCESS,
    get_month_states,
    explode_backfill_requests,
    with_month_state,
)
from farehouse.operators.schedule import Schedule

_MONTH_FOLDER_PATTERN = rf"\A{TRIPS_FOLDER}/year=([0-9]{{4}})/month=([0-9]{{2}})/"


def load_check(months_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the load status and first load time for each ``p_year`` and ``p_month``."""
    return with_month_state(months_df, log_df).select(
        *RUN_MONTH_COLUMNS, "is_loaded", "first_loaded_at"
    )


def load_latency(log_df: DataFrame) -> DataFrame:
    """Compute each valid month's time to first load, from month end and from the first attempt."""
    months_df = with_file_month(
        get_month_states(log_df).withColumn("source_file", requested_file_name())
    )
    month_end = last_day(file_month_start())
    return months_df.filter("file_year = p_year AND file_month = p_month").select(
        *RUN_MONTH_COLUMNS,
        "first_tried_at",
        "first_loaded_at",
        "failed_attempts",
        date_diff(day_of("first_loaded_at"), month_end).alias("days_after_month_end"),
        (elapsed_seconds("first_tried_at", "first_loaded_at") / 3600).alias(
            "hours_of_trying"
        ),
    )


def backfill_plan(requests_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """List the pending months of each backfill request, with their failed attempt counts."""
    exploded_df = explode_backfill_requests(requests_df)
    months_df = exploded_df.groupBy("request_id", *RUN_MONTH_COLUMNS).agg(
        row_count("times_listed")
    )
    return (
        with_month_state(months_df, log_df)
        .filter("NOT is_loaded")
        .select(*months_df.columns, "failed_attempts")
    )


def window_coverage(log_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Classify each scheduled window as 'succeeded', 'unsuccessful' or 'missed' from its runs."""
    join_keys = [*RUN_MONTH_COLUMNS, "p_day"]
    runs_df = log_df.groupBy(*join_keys).agg(
        row_count("log_rows"), count_where(IS_SUCCESS, "success_rows")
    )
    coverage_sql = (
        "CASE WHEN log_rows = 0 THEN 'missed' WHEN success_rows > 0 THEN 'succeeded' "
        "ELSE 'unsuccessful' END AS coverage"
    )
    return (
        schedule.windows(log_df.sparkSession)
        .join(runs_df, join_keys, "left")
        .fillna(0, ["log_rows", "success_rows"])
        .selectExpr(
            "window_start", *join_keys, "log_rows", "success_rows", coverage_sql
        )
    )


def repeated_loads(log_df: DataFrame) -> DataFrame:
    """Find months with multiple successful runs and sum the bytes written after the first run."""
    successes_df = log_df.filter(
        f"{IS_SUCCESS} AND {all_not_null_sql('run_id', *RUN_MONTH_COLUMNS)}"
    ).selectExpr(
        "run_id", "log_id", *RUN_MONTH_COLUMNS, "coalesce(bytes_written, 0) AS bytes"
    )
    return (
        get_first_per_key(successes_df, ["run_id"], ["log_id"])
        .groupBy(*RUN_MONTH_COLUMNS)
        .agg(
            row_count("success_runs"),
            min_by("run_id", "log_id").alias("first_run_id"),
            expr("sum(bytes) - min_by(bytes, log_id) AS extra_bytes"),
        )
        .filter("success_runs > 1")
    )


def lake_audit(
    log_df: DataFrame, files_df: DataFrame, one_file_per_month: bool = True
) -> DataFrame:
    """Reconcile each month's latest successful run against the bronze file listing.

    If ``one_file_per_month`` is false, a month may have as many files as its run logged.
    """
    partition_columns = {
        name: regexp_extract("file_path", _MONTH_FOLDER_PATTERN, group)
        for group, name in enumerate(RUN_MONTH_COLUMNS, start=1)
    }
    stored_df = (
        files_df.filter(col("file_path").rlike(_MONTH_FOLDER_PATTERN))
        .filter(col("file_path").endswith(FILE_SUFFIX))
        .withColumns(partition_columns)
        .groupBy(*RUN_MONTH_COLUMNS)
        .agg(row_count("file_count"), F.sum("size_bytes").alias("lake_bytes"))
    )
    max_files_sql = (
        "1" if one_file_per_month else "coalesce(max_by(files_written, log_id), 1)"
    )
    logged_df = (
        log_df.filter(f"{IS_SUCCESS} AND {all_not_null_sql(*RUN_MONTH_COLUMNS)}")
        .groupBy(*RUN_MONTH_COLUMNS)
        .agg(
            max_by("bytes_written", "log_id").alias("logged_bytes"),
            expr(max_files_sql).alias("allowed"),
        )
    )
    verdict_sql = (
        "CASE WHEN allowed IS NULL THEN 'unlogged' WHEN file_count = 0 THEN 'missing' "
        "WHEN file_count > allowed THEN 'extra_files' "
        "WHEN logged_bytes IS DISTINCT FROM lake_bytes THEN 'size_differs' ELSE 'ok' END AS verdict"
    )
    return (
        stored_df.join(logged_df, RUN_MONTH_COLUMNS, "full")
        .fillna(0, ["file_count", "lake_bytes"])
        .selectExpr(*stored_df.columns, "logged_bytes", verdict_sql)
    )
