"""Exact quantiles of integer columns, computed from a histogram."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``value_count`` and one column per quantile of ``value_col`` by key, ignoring nulls.

    Quantile q lies at position q(n - 1) of the sorted values. Between two values it is interpolated
    linearly, or is the lower one if ``interpolate`` is false.

    Equal values are counted before the shuffle, so a key's task processes one row per distinct
    value regardless of the key's row count.
    """
    key_window = Window.partitionBy(*keys)
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(key_window.orderBy(value_col)),
                "value_count": F.sum("count").over(key_window),
            }
        )
    )

    def quantile_sql(q: Fraction) -> str:
        scaled_position = f"((value_count - 1) * {q.numerator})"
        lower = f"min(IF(reached > {scaled_position} DIV {q.denominator}, {value_col}, NULL))"
        if not interpolate:
            return lower
        upper = f"min(IF(reached > {scaled_position} DIV {q.denominator} + 1, {value_col}, NULL))"
        fraction = f"({scaled_position} % {q.denominator}) / {q.denominator}"
        return f"{lower} + coalesce(double({upper}) - {lower}, 0D) * {fraction}"

    return histogram.groupBy(*keys, "value_count").agg(
        *(expr(quantile_sql(q)).alias(name) for name, q in quantiles.items())
    )
