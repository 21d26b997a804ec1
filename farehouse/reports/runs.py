"""Health reports for the ingestion jobs, built from the run log and the calls that populate it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, desc, expr, lit, when

from farehouse.functions.aggregates import count_where, row_count
from farehouse.functions.months import RUN_MONTH_COLUMNS
from farehouse.functions.predicates import all_not_null_sql
from farehouse.functions.quoting import alias_expressions
from farehouse.functions.times import day_of, elapsed, elapsed_seconds, minute_index_sql
from farehouse.operators.cumulative import cumulative_aggregate
from farehouse.operators.intervals import count_open_intervals
from farehouse.operators.joins import join_lookup
from farehouse.operators.picking import get_first_per_key
from farehouse.operators.runs import (
    IS_END,
    IS_FAILED,
    IS_RUNNING,
    IS_START,
    IS_SUCCESS,
    with_month_state,
)

# Four attempts of one hour each, with a one-minute retry delay.
MAX_RUN_DURATION = timedelta(minutes=243)


def daily_health(log_df: DataFrame) -> DataFrame:
    """Return status counts, bytes written, and mean and max duration per day and pipeline."""
    duration = when(
        expr("end_time >= start_time"), elapsed_seconds("start_time", "end_time")
    )
    return (
        log_df.withColumns({"run_date": day_of("start_time"), "seconds": duration})
        .groupBy("run_date", "pipeline_name")
        .agg(
            row_count("log_rows"),
            count_distinct("run_id").alias("run_count"),
            count_where(IS_SUCCESS, "success_rows"),
            count_where(IS_FAILED, "failed_rows"),
            count_where(IS_RUNNING, "running_rows"),
            expr("coalesce(sum(bytes_written), 0) AS bytes_written"),
            avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def stuck_runs(
    log_df: DataFrame, max_duration: timedelta = MAX_RUN_DURATION
) -> DataFrame:
    """Return runs still marked as running after ``max_duration``, as of the latest log time."""
    as_of_time = log_df.selectExpr("greatest(max(start_time), max(end_time))").scalar()
    stuck_df = (
        log_df.filter(IS_RUNNING)
        .withColumn("now", as_of_time)
        .filter(col("now") - col("start_time") > max_duration)
        .select(
            "log_id",
            "run_id",
            *RUN_MONTH_COLUMNS,
            "start_time",
            elapsed("start_time", "now", "MINUTE").alias("age_minutes"),
        )
    )
    return with_month_state(stuck_df, log_df).selectExpr(
        *stuck_df.columns, "is_loaded AS month_loaded"
    )


def overlapping_runs(log_df: DataFrame) -> DataFrame:
    """Return runs that started during other runs for the same month, with the overlap count."""
    output_columns = ["log_id", "run_id", *RUN_MONTH_COLUMNS, "start_time"]
    finished_df = log_df.filter(
        f"start_time < end_time AND {all_not_null_sql('run_id', *RUN_MONTH_COLUMNS)}"
    )
    runs_df = get_first_per_key(
        finished_df.select(*output_columns, "end_time"), ["run_id"], ["log_id"]
    )
    overlaps_df = (
        count_open_intervals(runs_df, "start_time", "end_time", RUN_MONTH_COLUMNS)
        .filter("level > 1")
        .selectExpr(
            *RUN_MONTH_COLUMNS, "instant AS start_time", "level - 1 AS others_running"
        )
    )
    return join_lookup(
        runs_df.select(*output_columns),
        overlaps_df,
        [*RUN_MONTH_COLUMNS, "start_time"],
        "inner",
    )


def failure_reasons(log_df: DataFrame) -> DataFrame:
    """Group failed runs by the first line of the error, lowercased with numbers masked as '#'."""
    reason_sql = r"trim(regexp_replace(lower(substring_index(error_message, '\n', 1)), '[0-9]+', '#'))"
    failures_df = log_df.filter(IS_FAILED)
    total_failures = failures_df.selectExpr("count(1)").scalar()
    return (
        failures_df.groupBy(
            expr(f"coalesce(nullif({reason_sql}, ''), '(none)') AS reason")
        )
        .agg(
            row_count("failure_rows"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .withColumn("failure_share", col("failure_rows") / total_failures)
        .select("reason", "failure_rows", "failure_share", "first_seen", "last_seen")
    )


def recovery_times(log_df: DataFrame) -> DataFrame:
    """Return each failed run with its month's next success, if any, and the time to recovery.

    Avoids joining failures to successes: a running minimum of success times over each month's
    distinct end times, in descending order, gives the next success.
    """
    finished_df = log_df.filter("end_time IS NOT NULL")
    end_times_df = (
        finished_df.filter(
            f"({IS_SUCCESS} OR {IS_FAILED}) AND {all_not_null_sql(*RUN_MONTH_COLUMNS)}"
        )
        .groupBy(*RUN_MONTH_COLUMNS, "end_time")
        .agg(expr(f"min(end_time) FILTER (WHERE {IS_SUCCESS}) AS recovered_at"))
    )
    minute_bucket_desc = -expr(minute_index_sql("end_time"))
    next_success_df = cumulative_aggregate(
        end_times_df,
        "recovered_at",
        F.min,
        RUN_MONTH_COLUMNS,
        order=[desc("end_time")],
        section=minute_bucket_desc,
    )
    return join_lookup(
        finished_df.filter(IS_FAILED), next_success_df, [*RUN_MONTH_COLUMNS, "end_time"]
    ).select(
        "log_id",
        *RUN_MONTH_COLUMNS,
        col("end_time").alias("failed_at"),
        "recovered_at",
        elapsed("end_time", "recovered_at", "SECOND").alias("wait_seconds"),
    )


def call_anomalies(calls_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return runs with a missing or duplicate start, no end, or both a success and a failure."""
    call_counts_df = (
        calls_df.groupBy("run_id", "call_id")
        .agg(
            expr(f"any({IS_START}) AS is_start"),
            expr(f"any({IS_END}) AS is_end"),
            expr(f"any({IS_END} AND {IS_SUCCESS}) AS is_success"),
            expr(f"any({IS_END} AND {IS_FAILED}) AS is_failure"),
        )
        .groupBy("run_id")
        .agg(
            count_where("is_start", "start_calls"),
            count_where("is_end", "end_calls"),
            count_where("is_success", "successes"),
            count_where("is_failure", "failures"),
        )
    )
    logged_runs_df = (
        log_df.select("run_id").distinct().withColumn("logged_starts", lit(1))
    )
    anomaly_predicates = {
        "no_start": "end_calls > 0 AND start_calls + logged_starts = 0",
        "no_end": "start_calls > 0 AND end_calls = 0",
        "repeated_start": "start_calls + logged_starts > 1",
        "conflicting_ends": "successes > 0 AND failures > 0",
    }
    return (
        call_counts_df.join(logged_runs_df, "run_id", "left")
        .fillna({"logged_starts": 0})
        .selectExpr(
            "run_id", "start_calls", "end_calls", *alias_expressions(anomaly_predicates)
        )
        .filter(" OR ".join(anomaly_predicates))
    )
