"""Ingest monthly files into bronze, skipping those that the run log shows as loaded.

Single-month loads, backfills, scheduled loads and recovery differ only in the months they request.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farehouse.functions.months import RUN_MONTH_COLUMNS, Month
from farehouse.functions.predicates import all_not_null_sql
from farehouse.lake import Lake
from farehouse.operators.frames import create_local_df, cache_eagerly
from farehouse.operators.picking import get_first_per_key
from farehouse.operators.runs import (
    IS_FAILED,
    SKIPPED,
    get_interrupted_months,
    filter_not_loaded,
)
from farehouse.operators.schedule import Schedule
from farehouse.plans.copying import (
    COUNTERS,
    RETRY,
    Outcome,
    RetryPolicy,
    Sizes,
    copy_and_log,
)
from farehouse.sources.monthly_files import Source

FIRST_DAY = "01"
SCHEDULE = "schedule"


def load_months(
    lake: Lake,
    source: Source,
    requests: DataFrame,
    job_name: str,
    retry: RetryPolicy = RETRY,
    sizes: Sizes = None,
) -> DataFrame:
    """Load the requested months that aren't loaded yet, each as one run of ``job_name``.

    ``requests`` has one row per month, with ``p_year``, ``p_month`` and ``p_day``. It is returned
    with each month's status, counters and error.
    """

    def find_pending() -> tuple[DataFrame, list[Month]]:
        pending = cache_eagerly(
            filter_not_loaded(requests, lake.run_log.read(assign_ids=False)), "pending"
        )
        return pending, source.worth_reading(pending)

    outcomes = copy_and_log(lake, job_name, find_pending, source.read, retry, sizes)
    skipped_defaults = {"status": SKIPPED} | dict.fromkeys(COUNTERS, 0)
    return requests.join(outcomes, RUN_MONTH_COLUMNS, "left").fillna(skipped_defaults)


def build_month_requests(
    lake: Lake, months: Iterable[tuple[str, str]], day: str = FIRST_DAY
) -> DataFrame:
    """Build one request per distinct (year, month) pair."""
    rows = ((*month, day) for month in dict.fromkeys(months))
    return create_local_df(
        lake.spark, rows, "p_year string, p_month string, p_day string"
    )


def ingest_month(
    lake: Lake,
    source: Source,
    year: str,
    month: str,
    day: str = FIRST_DAY,
    retry: RetryPolicy = RETRY,
) -> DataFrame:
    """Load one month. ``day`` is logged, but ignored when checking whether the month is loaded."""
    request = build_month_requests(lake, [(year, month)], day)
    return load_months(lake, source, request, "ingest_month", retry)


def backfill(
    lake: Lake,
    source: Source,
    months: DataFrame | Iterable[tuple[str, str]],
    retry: RetryPolicy = RETRY,
) -> DataFrame:
    """Load months given as (year, month) pairs or as a DataFrame of ``p_year`` and ``p_month``.

    Order and duplicates are ignored. A rerun skips loaded months and retries failed ones.
    """
    requested_months = (
        months if isinstance(months, DataFrame) else build_month_requests(lake, months)
    )
    distinct_months = (
        requested_months.select(*RUN_MONTH_COLUMNS)
        .filter(all_not_null_sql(*RUN_MONTH_COLUMNS))
        .distinct()
    )
    requests = distinct_months.withColumn("p_day", lit(FIRST_DAY))
    return load_months(lake, source, requests, "backfill", retry)


def catch_up(
    lake: Lake, source: Source, schedule: Schedule, retry: RetryPolicy = RETRY
) -> DataFrame:
    """Process a schedule's windows, giving each the status it would get if run chronologically.

    A month's first window loads it, and the later ones are skipped. If that load fails, every later
    window of the month is logged as a failed run with its own day, without retrying the copy.
    """
    windows = schedule.windows(lake.spark)
    first_windows = get_first_per_key(windows, RUN_MONTH_COLUMNS, ["window_start"])
    load_results = load_months(lake, source, first_windows, SCHEDULE, retry)
    outcomes = windows.join(
        load_results.selectExpr(*Outcome._fields, "window_start AS run_at"),
        RUN_MONTH_COLUMNS,
    )
    windows_after_failure = outcomes.filter(f"{IS_FAILED} AND window_start > run_at")
    if not windows_after_failure.isEmpty():
        runs = lake.run_log.start(windows_after_failure, SCHEDULE)
        lake.run_log.end(
            runs.join(load_results.select(*Outcome._fields), RUN_MONTH_COLUMNS)
        )
    return outcomes.selectExpr(
        *windows.columns,
        f"IF(window_start = run_at OR {IS_FAILED}, status, '{SKIPPED}') AS status",
        "IF(window_start = run_at, rows_landed, 0) AS rows_landed",
    )


def recover(lake: Lake, source: Source, retry: RetryPolicy = RETRY) -> DataFrame:
    """Reload the months that have a source file and whose runs all failed or never ended.

    Their directories are fully overwritten, so no partial writes remain.
    """
    interrupted = get_interrupted_months(lake.run_log.read(assign_ids=False))
    requests = build_month_requests(lake, source.months()).join(
        interrupted, RUN_MONTH_COLUMNS, "left_semi"
    )
    return load_months(lake, source, requests, "recovery", retry)
