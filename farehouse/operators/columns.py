"""Compute the same aggregates for multiple columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Return one row per group and ``column_name``, with one column per measure.

    Each measure is a SQL aggregate template with a ``{column}`` placeholder. Unpivoting happens
    after aggregation, so the input is neither exploded nor rescanned.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{sql.format(column=column)} AS {name}" for name, sql in measures.items()
        )
        return f"struct('{column}' AS column_name, {', '.join(fields)})"

    entries = expr(f"array({', '.join(map(build_struct_sql, columns))})")
    return df.groupBy(*by).agg(entries.alias("entries")).select(*by, inline("entries"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value``, including nulls. Columns must share a type."""
    column_names = array(*map(lit, columns))
    return (
        df.select(posexplode(array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .select(column_names[col("position")].alias("column_name"), "value", "count")
    )
