"""Approximate statistics for many columns in a single pass, using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from farehouse.functions.aggregates import sum_columns
from farehouse.functions.predicates import finite_or_null_sql
from farehouse.operators.columns import aggregate_columns
from farehouse.operators.frames import create_local_df, union_all

# Gives a quantile rank error below 0.02 percent with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# A distinct count has a standard error of about 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 500


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[float]
) -> DataFrame:
    """Return the ``value_count`` and quantile ``estimates`` of finite values per ``column_name``.

    ``estimates`` has one element per rank, or is null if the column has no finite values.
    """
    finite_values = df.selectExpr(
        *(f"{finite_or_null_sql(name)} AS {name}" for name in columns)
    )
    sketches = _build_partial_sketches(
        finite_values, [], f"kll_sketch_agg_double({{column}}, {_QUANTILE_SKETCH_SIZE})"
    )
    merge_sql = f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})"
    ranks_sql = ", ".join(f"{rank}D" for rank in ranks)
    estimates = expr(f"kll_sketch_get_quantile_double({merge_sql}, array({ranks_sql}))")
    return (
        _add_empty_sketches(sketches, columns)
        .groupBy("column_name")
        .agg(
            *sum_columns("value_count"),
            when(F.sum("value_count") > 0, estimates).alias("estimates"),
        )
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return ``value_count`` and ``distinct_estimate`` per ``column_name`` and value of ``by``.

    ``by`` must not be null in the input; in the result, null marks the grand total rows. Values are
    hashed first, because the HLL sketch rejects doubles and timestamps and skips empty strings.
    """
    hashed = df.selectExpr(
        by,
        *(f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in columns),
    )
    sketches = _build_partial_sketches(
        hashed, [by], f"hll_sketch_agg({{column}}, {_DISTINCT_SKETCH_BITS})"
    )
    return (
        _add_empty_sketches(
            sketches.withColumn(by, expr(f"explode(array({by}, NULL))")), columns
        )
        .groupBy(by, "column_name")
        .agg(
            *sum_columns("value_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def _build_partial_sketches(
    df: DataFrame, by: Sequence[str], agg_template: str
) -> DataFrame:
    """Build a ``sketch`` per group, column and batch of partitions, so no task merges them all."""
    return aggregate_columns(
        df.withColumn(
            "bundle", expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
        ),
        [name for name in df.columns if name not in by],
        by=[*by, "bundle"],
        value_count="count({column})",
        sketch=agg_template,
    )


def _add_empty_sketches(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count row per column, so that an empty table still produces results."""
    placeholder_rows = ((name, 0) for name in columns)
    schema = "column_name string, value_count bigint"
    return union_all(
        [sketches, create_local_df(sketches.sparkSession, placeholder_rows, schema)]
    )
