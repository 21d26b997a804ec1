"""Helpers for passing input rows through joins without column name collisions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct, so ``helper_cols`` can be added without collisions."""
    columns = (column.alias(name) for name, column in helper_cols.items())
    return df.select(struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, overwriting columns of the same name."""
    row = reduce(
        lambda acc, name: acc.withField(name, result_cols[name]),
        result_cols,
        col("row"),
    )
    return df.select(row.alias("row")).select("row.*")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast.

    Spark estimates from the size on disk, which is misleading as ids and positions compress so well.
    """
    return df.hint("merge")
