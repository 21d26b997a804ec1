"""Ingest monthly files as they arrive at the source, instead of on a daily schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.aggregates import row_count
from farehouse.functions.months import (
    RUN_MONTH_COLUMNS,
    Month,
    rename_to_run_month,
    with_file_month,
)
from farehouse.lake import Lake
from farehouse.operators.filing import list_file_months
from farehouse.operators.frames import cache_eagerly
from farehouse.operators.runs import FAILED, IS_SUCCESS, SKIPPED, SUCCESS
from farehouse.plans.copying import RETRY, RetryPolicy, copy_and_log
from farehouse.plans.ingest import load_months, build_month_requests
from farehouse.sources.monthly_files import Source
from farehouse.streaming.batches import limit_state_partitions, start_stream

LANDING_STREAM = "landing_stream"


def start_landing_stream(
    lake: Lake,
    source: Source,
    every: str | None = None,
    retry_policy: RetryPolicy = RETRY,
    **options: str,
) -> StreamingQuery:
    """Run the batch ingest for each month whose file arrives, and track its source row count.

    The ingest copies all part files that exist at that time. If more arrive later, the stream
    reloads the month.
    """

    def ingest_batch(file_counts: DataFrame, _: int) -> None:
        file_counts = cache_eagerly(file_counts, "arrivals")
        loads = load_months(
            lake,
            source,
            build_month_requests(lake, list_file_months(file_counts)),
            LANDING_STREAM,
            retry_policy,
        )
        skipped_loads = loads.filter(col("status") == SKIPPED)
        skipped_files = rename_to_run_month(with_file_month(file_counts)).join(
            skipped_loads, RUN_MONTH_COLUMNS, "left_semi"
        )
        copy_and_log(
            lake,
            LANDING_STREAM,
            lambda: _find_incomplete_months(lake, skipped_files),
            source.read,
            retry_policy,
        )
        lake.control(LANDING_STREAM).upsert(file_counts, ["source_file"])

    file_counts = (
        source.arriving_files(**options)
        .groupBy("source_file")
        .agg(row_count("source_rows"))
    )
    with limit_state_partitions(lake):
        return start_stream(lake, LANDING_STREAM, file_counts, ingest_batch, every)


def _find_incomplete_months(
    lake: Lake, source_counts: DataFrame
) -> tuple[DataFrame, list[Month]]:
    """Find non-reissued months loaded by this stream with fewer rows in bronze than at the source."""
    loaded_months = list_file_months(
        source_counts.join(
            _read_landing_runs(lake).filter(IS_SUCCESS), RUN_MONTH_COLUMNS, "left_semi"
        )
    )
    bronze_counts = (
        lake.bronze.lineage(loaded_months)
        .groupBy("source_file")
        .agg(row_count("bronze_rows"), F.max("published_at").alias("published_at"))
    )
    joined = source_counts.join(bronze_counts, "source_file")
    incomplete_months = list_file_months(
        joined.filter("bronze_rows < source_rows AND published_at IS NULL")
    )
    return build_month_requests(lake, incomplete_months), incomplete_months


def _read_landing_runs(lake: Lake) -> DataFrame:
    return lake.run_log.read(assign_ids=False).filter(
        col("pipeline_name") == LANDING_STREAM
    )


def landing_report(lake: Lake) -> DataFrame:
    """Return the stream's latest load status and source and bronze row counts per received month."""
    file_counts = lake.control(LANDING_STREAM).read_or_empty(
        "source_file string, source_rows bigint"
    )
    source_counts = rename_to_run_month(with_file_month(file_counts)).filter(
        "p_year IS NOT NULL"
    )
    latest_status = (
        f"IF(max_by({IS_SUCCESS}, start_time), '{SUCCESS}', '{FAILED}') AS status"
    )
    runs = _read_landing_runs(lake).groupBy(*RUN_MONTH_COLUMNS).agg(expr(latest_status))
    bronze_counts = rename_to_run_month(lake.bronze.manifest()).withColumnRenamed(
        "row_count", "bronze_rows"
    )
    return (
        source_counts.join(runs, RUN_MONTH_COLUMNS, "left")
        .join(bronze_counts, RUN_MONTH_COLUMNS, "left")
        .fillna({"status": SKIPPED, "bronze_rows": 0})
        .select(*RUN_MONTH_COLUMNS, "status", "source_rows", "bronze_rows")
    )
