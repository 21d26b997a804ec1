"""Run log transformations: derive each month's load state and apply calls to the log.

A run makes two calls. ``START`` inserts a row with status ``RUNNING``; ``END`` updates the outcome
on every row with its ``run_id``. Calls may be duplicated or arrive out of order. String comparisons
are always exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit

from farehouse.functions.aggregates import count_where
from farehouse.functions.months import RUN_MONTH_COLUMNS
from farehouse.functions.predicates import all_not_null_sql
from farehouse.operators.cumulative import with_row_number
from farehouse.operators.frames import union_all
from farehouse.operators.joins import join_lookup
from farehouse.operators.picking import get_last_per_key

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Reported for a month that needed no run; never logged.
SKIPPED = "SKIPPED"

IS_RUNNING = f"status = '{RUNNING}'"
IS_SUCCESS = f"status = '{SUCCESS}'"
IS_FAILED = f"status = '{FAILED}'"

START = "START"
END = "END"
IS_START = f"call_type = '{START}'"
IS_END = f"call_type = '{END}'"

CALL_ORDER = ["called_at", "call_id"]
# Payload columns of START and END calls, respectively.
PARAMETER_COLUMNS = ["pipeline_name", "p_year", "p_month", "p_day"]
OUTCOME_COLUMNS = ["status", "files_written", "bytes_written", "error_message"]


def get_month_states(log: DataFrame) -> DataFrame:
    """Return one row per logged month. Any success marks it as loaded, regardless of later runs."""
    return log.groupBy(*RUN_MONTH_COLUMNS).agg(
        expr(f"count_if({IS_SUCCESS}) > 0 AS is_loaded"),
        F.min("start_time").alias("first_tried_at"),
        expr(f"min(end_time) FILTER (WHERE {IS_SUCCESS}) AS first_loaded_at"),
        count_where(IS_FAILED, "failed_attempts"),
        count_where(IS_RUNNING, "open_attempts"),
    )


def with_month_state(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add the :func:`get_month_states` columns to each row. A null year or month never matches."""
    return join_lookup(df, get_month_states(log), RUN_MONTH_COLUMNS).fillna(
        {"is_loaded": False, "failed_attempts": 0, "open_attempts": 0}
    )


def filter_not_loaded(df: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows whose month has no successful run."""
    loaded_months = log.filter(IS_SUCCESS).select(*RUN_MONTH_COLUMNS).distinct()
    return join_lookup(df, loaded_months, RUN_MONTH_COLUMNS, "left_anti")


def get_interrupted_months(log: DataFrame) -> DataFrame:
    """Return the attempted months whose runs all failed or never ended."""
    is_interrupted = "NOT is_loaded AND failed_attempts + open_attempts > 0"
    return get_month_states(log).filter(is_interrupted).select(*RUN_MONTH_COLUMNS)


def explode_backfill_requests(requests: DataFrame) -> DataFrame:
    """Explode backfill requests into one row per entry, dropping null years and months."""
    return requests.selectExpr(
        "request_id", "inline(p_months) AS (p_year, p_month)"
    ).filter(all_not_null_sql(*RUN_MONTH_COLUMNS))


def get_new_runs(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Return a run row for each START call not yet in ``log``, deduplicated by ``call_id``.

    Each row has the earliest ``batch`` that the call arrived in, and no ``log_id`` yet.
    """
    logged_call_ids = log.select("call_id").filter("call_id IS NOT NULL")
    start_calls = calls.filter(IS_START).withColumnRenamed("called_at", "start_time")
    first_values = (
        first(name).alias(name) for name in ("run_id", *PARAMETER_COLUMNS, "start_time")
    )
    return (
        start_calls.groupBy("call_id")
        .agg(F.min("batch").alias("batch"), *first_values, lit(RUNNING).alias("status"))
        .join(logged_call_ids, "call_id", "left_anti")
    )


def get_latest_end_calls(calls: DataFrame) -> DataFrame:
    """Return the latest END call for each run."""
    end_calls = calls.filter(IS_END).select(
        "run_id", "call_type", *CALL_ORDER, *OUTCOME_COLUMNS
    )
    return get_last_per_key(end_calls, ["run_id"], CALL_ORDER)


def apply_end_calls(runs: DataFrame, end_calls: DataFrame) -> DataFrame:
    """Overwrite each row's outcome and end time from its run's END call, including null values."""
    outcomes = end_calls.selectExpr(
        "run_id",
        f"struct(called_at AS end_time, {', '.join(OUTCOME_COLUMNS)}) AS outcome",
    )
    updates = {
        name: expr(f"IF(outcome IS NULL, {name}, outcome.{name})")
        for name in ("end_time", *OUTCOME_COLUMNS)
    }
    return join_lookup(runs, outcomes, ["run_id"]).withColumns(updates).drop("outcome")


def insert_start_calls(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the log with a row appended for every START call that is not yet logged.

    New rows get the next consecutive ``log_id``s, ordered by ``batch`` and then by call order, so
    a later batch never changes an id.
    """
    max_log_id = log.selectExpr("coalesce(max(log_id), 0)").scalar()
    new_runs = with_row_number(
        get_new_runs(calls, log), "log_id", ["batch", "start_time", "call_id"]
    )
    return union_all(
        [log, new_runs.withColumn("log_id", col("log_id") + max_log_id).drop("batch")]
    )


def get_current_run_state(calls: DataFrame) -> DataFrame:
    """Return one row per started run, using only its first START call and its last END call."""
    start_fields = ", ".join([*CALL_ORDER, *PARAMETER_COLUMNS])
    end_fields = ", ".join([*CALL_ORDER, *OUTCOME_COLUMNS])
    return (
        calls.groupBy("run_id")
        .agg(
            expr(f"min(struct({start_fields})) FILTER (WHERE {IS_START}) AS started"),
            expr(f"max(struct({end_fields})) FILTER (WHERE {IS_END}) AS ended"),
        )
        .filter("started IS NOT NULL")
        .selectExpr(
            "run_id",
            *(f"started.{name}" for name in PARAMETER_COLUMNS),
            f"IF(ended IS NULL, '{RUNNING}', ended.status) AS status",
            "ended.files_written",
            "ended.bytes_written",
            "started.called_at AS start_time",
            "ended.called_at AS end_time",
            "ended.error_message",
        )
    )
