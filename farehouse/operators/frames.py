"""Helpers for creating, collecting and caching small or reused DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.storage import scratch_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_IN_MEMORY_ROWS = 10_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with a size known to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df``, or return None above ``max_rows`` so the caller can process it in Spark."""
    head = df.limit(max_rows + 1).toArrow()
    return head if len(head) <= max_rows else None


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result has no lineage, survives the loss of any executor and has a known size.
    """
    path = str(scratch_folder(df.sparkSession, label) / "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cache_eagerly(
    df: DataFrame, label: str, max_rows: int = MAX_IN_MEMORY_ROWS
) -> DataFrame:
    """Eagerly evaluate a typically small DataFrame so it can be reused without recomputation.

    Results of up to ``max_rows`` rows stay in memory. Larger ones fall back to :func:`materialize`.
    """
    local_df = _to_local_df_if_small(df, max_rows)
    return materialize(df, label) if local_df is None else local_df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_IN_MEMORY_ROWS) -> DataFrame:
    """Evaluate ``df`` and add a broadcast hint if it has at most ``max_rows`` rows."""
    local_df = _to_local_df_if_small(df, max_rows)
    return df if local_df is None else broadcast(local_df)


def _to_local_df_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    arrow_table = collect_if_small(df, max_rows)
    return (
        None
        if arrow_table is None
        else df.sparkSession.createDataFrame(arrow_table, df.schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, for jobs too small to saturate the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
