"""Skew-resistant running totals and row numbers that spread a key's rows across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from farehouse.operators.frames import materialize, union_all


def cumulative_aggregate(
    df: DataFrame,
    value_col: str,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order: Sequence[str | Column],
    section: Column,
) -> DataFrame:
    """Replace ``value_col`` with its running aggregate per key, including the current row.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``.

    Partitioning by ``keys`` alone would sort a hot key in one task. ``section`` splits each key
    into bounded buckets, such as minutes, and must be non-decreasing in ``order``. Each section is
    its own window partition, seeded with an extra row holding the aggregate of preceding sections.
    """
    sectioned_df = df.withColumn("section", section)
    section_window = Window.partitionBy(*keys).orderBy("section")
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_df = (
        sectioned_df.groupBy(*keys, "section")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_window))
    )
    running_window = (
        Window.partitionBy(*keys, "section")
        .orderBy(asc_nulls_first("is_row"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([sectioned_df.withColumn("is_row", lit(True)), seed_df])
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter("is_row")
        .select(*df.columns)
    )


def with_row_number(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted by ``order``, as the ``bigint`` column ``name``.

    ``order`` must be unique. Rows are range-partitioned and sorted, and each partition is offset by
    the preceding row count. Range boundaries are sampled, so the partitions are materialized before
    being read twice. Only one row per shuffle partition is broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"range": spark_partition_id(), name: monotonically_increasing_id()}
        ),
        "ranges",
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .agg(count("*").alias("size"), F.max(name).alias("last_id"))
        .selectExpr("range", "sum(size) OVER (ORDER BY range) - last_id AS shift")
    )
    return partitioned_df.join(broadcast(offsets_df), "range").selectExpr(
        *df.columns, f"{name} + shift AS {name}"
    )
