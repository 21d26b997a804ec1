"""Aggregate and window expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def row_count(alias: str) -> Column:
    return expr(f"count(1) AS {alias}")


def count_where(condition: str, alias: str) -> Column:
    """Count the rows matching a SQL condition. Rows where it evaluates to null are not counted."""
    return expr(f"count_if({condition}) AS {alias}")


def fraction_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return ``count_col`` as a fraction of its total within each ``partition_cols`` group.

    Intended for data already aggregated by code, zone, band or month. Its row count doesn't grow
    with trip volume, and using a window avoids a second scan to compute the total.
    """
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up existing aggregates."""
    return [expr(f"sum({name}) AS {name}") for name in columns]
