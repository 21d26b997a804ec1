"""Assign trips to the month in their ``source_file`` name. Each file name is parsed only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from farehouse.functions.months import FILE_MONTH_COLUMNS, Month, with_file_month
from farehouse.operators.frames import create_local_df, union_all


def count_rows_by_month(df: DataFrame) -> dict[Month, int]:
    """Count rows per file month (at most 120,000 months), skipping file names without a month."""
    files_df = with_file_month(df.groupBy("source_file").count())
    month_counts = files_df.groupBy(*FILE_MONTH_COLUMNS).sum("count").collect()
    return {Month(year, month): count for year, month, count in month_counts if year}


def list_file_months(df: DataFrame) -> list[Month]:
    """Return the months parsed from the source file names in ``df``, oldest first."""
    return sorted(count_rows_by_month(df))


def count_months(dfs: Sequence[DataFrame]) -> dict[Month, int]:
    """Count rows per month across DataFrames that already have ``file_year`` and ``file_month``."""
    if not dfs:
        return {}
    counts_df = (
        union_all(df.select(*FILE_MONTH_COLUMNS) for df in dfs)
        .groupBy(*FILE_MONTH_COLUMNS)
        .count()
    )
    return {Month(year, month): count for year, month, count in counts_df.collect()}


def filter_by_file_months(df: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Filter to the source files for ``months``, adding ``file_year`` and ``file_month``."""
    in_months = col("source_file").isin([month.file_name for month in months])
    return _join_file_months(df.filter(in_months), months)


def filed_rows(df: DataFrame) -> DataFrame:
    """Add ``file_year`` and ``file_month``; both are null if the file name has no month."""
    return _join_file_months(df, list_file_months(df))


def _join_file_months(df: DataFrame, months: Sequence[Month]) -> DataFrame:
    lookup_df = create_local_df(
        df.sparkSession,
        [(month.file_name, *month) for month in months],
        "source_file string, file_year string, file_month string",
    )
    return df.join(broadcast(lookup_df), "source_file", "left").select(
        *df.columns, *FILE_MONTH_COLUMNS
    )
