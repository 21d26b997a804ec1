"""Sync the materialized silver and gold tables with bronze and the lake's cleaning rules.

Each layer records the inputs of every month: the month's bronze files and the rules version. A
refresh rebuilds only the months whose inputs have changed. This checkpoint is written last, so a
job that fails between two layers, or within one, can be completed by rerunning it.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.errors import require
from farehouse.functions.aggregates import count_where, row_count
from farehouse.functions.months import FILE_MONTH_COLUMNS, FILE_YEAR_SQL, Month
from farehouse.lake import Lake
from farehouse.lake.views import SILVER_TRIPS, Views
from farehouse.operators.cleaning import (
    IS_CLEAN_TRIP,
    flag_counts,
    filter_clean,
    to_silver,
)
from farehouse.operators.editions import EDITION_KEY
from farehouse.operators.frames import cache_eagerly
from farehouse.operators.rules import Limits
from farehouse.plans.daily_summary import DAILY_SUMMARY, DailySummary
from farehouse.plans.dashboard import DASHBOARD, refresh_dashboard
from farehouse.plans.fact_table import FACT_TRIPS, replace_facts

SILVER = "silver"
CLEAN_TRIPS = "clean_trips"


class _BronzeChange(NamedTuple):
    """The changed ``files`` and all their current ``raw`` bronze rows. A file may have no rows."""

    raw: DataFrame
    files: list[str]


def _replace_silver(lake: Lake, change: _BronzeChange) -> None:
    with lake.lock(SILVER):
        lake.silver.replace_files(change.raw)


def _replace_clean_trips(lake: Lake, change: _BronzeChange) -> None:
    clean = to_silver(filter_clean(change.raw), keep=["source_file"])
    lake.gold(CLEAN_TRIPS).replace_partitions(clean, "source_file", change.files)


_REPLACE_HANDLERS: dict[str, Callable[[Lake, _BronzeChange], object]] = {
    SILVER: _replace_silver,
    CLEAN_TRIPS: _replace_clean_trips,
    FACT_TRIPS: lambda lake, change: replace_facts(
        lake, change.raw, lake.zones(), change.files
    ),
    DAILY_SUMMARY: lambda lake, change: DailySummary(lake).replace_files(change.raw),
    DASHBOARD: lambda lake, change: refresh_dashboard(lake, change.raw, lake.zones()),
}

# Tables with one row per clean trip, mapped to their column prefix in the reconciliation report.
_GOLD_TRIP_TABLES = {CLEAN_TRIPS: "gold", FACT_TRIPS: "fact"}


def list_stored_layers(lake: Lake, *extra_layers: str) -> list[str]:
    """List the layers materialized in ``lake``, plus ``extra_layers``, from silver to gold."""

    def is_stored(name: str) -> bool:
        return (
            lake.silver.root.exists()
            if name == SILVER
            else bool(lake.gold(name).numbers())
        )

    return [
        name for name in _REPLACE_HANDLERS if name in extra_layers or is_stored(name)
    ]


def refresh_layers(
    lake: Lake, layers: Sequence[str], months: Collection[Month] | None = None
) -> None:
    """Rebuild each layer's missing or stale months, restricted to ``months`` if given."""
    with lake.lock("layers"):
        rules_version = lake.limits_version()
        fingerprints = {
            month: f"{stamp} {rules_version}"
            for month, stamp in lake.bronze.stamps(months).items()
        }
        for name in layers:
            checkpoint = lake.record(f"made_from/{name}")
            previous = checkpoint.read()
            stale = [
                month
                for month in fingerprints
                if previous.get(str(month)) != fingerprints[month]
            ]
            if stale:
                raw = lake.under_rules(lake.bronze.read(stale))
                _REPLACE_HANDLERS[name](
                    lake, _BronzeChange(raw, [month.file_name for month in stale])
                )
                checkpoint.write(
                    previous | {str(month): fingerprints[month] for month in stale}
                )


def check_layers(
    lake: Lake, layers: Sequence[str], months: Collection[Month] | None = None
) -> DataFrame:
    """Return each month's edition and its totals in bronze and each trip table in ``layers``.

    Raises ``CheckFailed`` unless silver matches bronze's row count and edition, and gold
    matches its clean trip count.
    """
    raw = lake.under_rules(lake.bronze.read(months))
    report = (
        to_silver(raw, keep=[*EDITION_KEY, *FILE_MONTH_COLUMNS])
        .groupBy("source_file", *FILE_MONTH_COLUMNS)
        .agg(
            F.max("published_at").alias("published_at"),
            row_count("bronze_rows"),
            count_where(IS_CLEAN_TRIP, "clean_rows"),
        )
    )
    files = [month.file_name for month in months or ()]
    month_filter = lit(True) if months is None else col("source_file").isin(files)
    conditions = ["true"]
    if SILVER in layers:
        silver = (
            lake.silver.read()
            .filter(month_filter)
            .groupBy("source_file")
            .agg(
                F.max("published_at").alias("silver_edition"),
                row_count("silver_rows"),
                count_where(
                    f"year(pickup_datetime) <> {FILE_YEAR_SQL}", "other_year_rows"
                ),
                *flag_counts(),
            )
        )
        report = report.join(silver, "source_file", "full")
        conditions.append(
            "silver_rows = bronze_rows AND silver_edition <=> published_at"
        )
    for name, prefix in _GOLD_TRIP_TABLES.items():
        if name in layers:
            trips = lake.gold(name).read_or_empty(
                "source_file string, total_amount decimal(10, 2)"
            )
            revenue = (
                F.sum("total_amount").cast("decimal(20, 2)").alias(f"{prefix}_revenue")
            )
            by_file = trips.filter(month_filter).groupBy("source_file")
            totals = by_file.agg(row_count(f"{prefix}_rows"), revenue)
            report = report.join(totals, "source_file", "full")
            conditions.append(f"{prefix}_rows = clean_rows")
    return require_reconciled(report.fillna(0), " AND ".join(conditions))


def require_reconciled(report: DataFrame, condition: str) -> DataFrame:
    """Cache and return ``report``. Raises ``CheckFailed`` if any row violates ``condition``."""
    report = cache_eagerly(report, "account")
    mismatch = report.filter(f"NOT ({condition})").first()
    require(mismatch is None, f"the layers disagree about a month: {mismatch}")
    return report


def change_rules(lake: Lake, rule_config: Limits, *extra_layers: str) -> list[str]:
    """Apply ``rule_config`` to the lake's reports, views, stored layers and ``extra_layers``.

    Bronze is not modified. Returns the layers that are now up to date.
    """
    lake.set_limits(rule_config)
    for views in Views.over(lake.bronze.root):
        views.republish_rules(rule_config.rules)
    layers = list_stored_layers(lake, *extra_layers)
    refresh_layers(lake, layers)
    return layers


def rebuild_lake(lake: Lake, rule_config: Limits = Limits()) -> DataFrame:
    """Materialize silver and clean trips using ``rule_config``, then run :func:`check_layers`."""
    return check_layers(lake, change_rules(lake, rule_config, SILVER, CLEAN_TRIPS))


def build_lake_from_bronze(
    spark: SparkSession, bronze_root: str, lake_root: str, persistent: bool = False
) -> DataFrame:
    """Build a lake on externally managed ``year=YYYY/month=MM`` partitions at ``bronze_root``.

    Every Parquet file belongs to its partition's month, regardless of name or nesting depth. No
    files are copied or modified. A rerun processes the months that changed since the last run.
    Returns the :func:`check_layers` report, with the silver view's row count as ``view_rows``.
    """
    lake = Lake.adopting(spark, lake_root, bronze_root)
    views = Views(spark, persistent)
    views.publish_silver(lake.bronze.select_sql(), lake.limits().rules)
    layers = list_stored_layers(lake, SILVER, CLEAN_TRIPS)
    refresh_layers(lake, layers)
    view_counts = (
        views.read(SILVER_TRIPS)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(row_count("view_rows"))
    )
    report = (
        check_layers(lake, layers)
        .join(view_counts, FILE_MONTH_COLUMNS, "full")
        .fillna(0)
    )
    return require_reconciled(report, "view_rows = bronze_rows")
