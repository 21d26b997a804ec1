"""Replace a lake's monthly files with their republished editions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from farehouse.functions.months import Month
from farehouse.lake import Lake
from farehouse.operators.editions import get_latest_editions, find_newer_editions
from farehouse.operators.filing import list_file_months, filter_by_file_months
from farehouse.operators.joins import filter_by_keys
from farehouse.plans.copying import RETRY, RetryPolicy, copy_and_log
from farehouse.plans.ingest import build_month_requests
from farehouse.plans.layers import check_layers, refresh_layers, list_stored_layers


def apply_reissues(
    lake: Lake, reissues: DataFrame, retry: RetryPolicy = RETRY
) -> DataFrame:
    """Overwrite each month with its latest edition in ``reissues``, and log a run for it.

    Bronze stores each reissued month's ``published_at``, so reapplying an edition, or applying an
    older one out of order, is a no-op. Returns the outcome of each run.
    """
    latest_editions = get_latest_editions(reissues)

    def find_pending() -> tuple[DataFrame, list[Month]]:
        months = list_file_months(
            find_newer_editions(
                latest_editions, lake.bronze.lineage(list_file_months(latest_editions))
            )
        )
        return build_month_requests(lake, months), months

    read_months = partial(_read_months, filter_by_keys(reissues, latest_editions))
    return copy_and_log(lake, "reissue", find_pending, read_months, retry)


def propagate_reissues(
    lake: Lake,
    reissues: DataFrame,
    retry: RetryPolicy = RETRY,
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply ``reissues`` to bronze, every materialized layer, and the layers in ``also``.

    The layers are refreshed from bronze and reconciled against it, so they converge on the same
    edition even if an earlier run failed partway. Returns the outcome of each reload.
    """
    outcomes = apply_reissues(lake, reissues, retry)
    if layers := list_stored_layers(lake, *also):
        months = list_file_months(reissues)
        refresh_layers(lake, layers, months)
        check_layers(lake, layers, months)
    return outcomes


def _read_months(rows: DataFrame, months: Sequence[Month]) -> list[DataFrame]:
    return [filter_by_file_months(rows, months)]
