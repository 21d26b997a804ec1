"""Exact top-k inner product search, using a pivot table to prune candidates.

The index stores each vector's distances to a set of pivots (LAESA: Micó, Oncina and Vidal, 1994). By
the triangle inequality, ``|d(q, p) - d(x, p)|`` is a lower bound on ``d(q, x)`` for every pivot
``p``. Since ``2 q·x = |q|² + |x|² - d(q, x)²``, the largest one gives an upper bound on the score.
Candidates are scored in descending order of upper bound until none of the rest can enter the top k.

Pruning depends on the data: it skips most candidates for clustered vectors, and few for vectors
that are spread uniformly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    concat,
    desc,
    floor,
    lit,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from farehouse.llm.shipping import ship_library
from farehouse.operators.cumulative import with_row_number
from farehouse.operators.frames import create_local_df, materialize
from farehouse.storage import scratch_folder

PIVOT_SAMPLE = 1024
QUERY_BLOCK_BYTES = 16 << 20

# Distances are stored as float32. This relative margin is 20 times their worst-case rounding error.
MARGIN = 1e-5

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
MAX_SQUARED_LENGTH = 2.0**63 * (1 - 1e-9)

# Below these squared norms, every partial sum of an inner product is exact in the given dtype.
EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52, np.int64: np.inf}

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantised(embedding: Column | str, scale: int) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``, or null if it is null or not finite."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(embedding, quantise)


@dataclass(frozen=True)
class PivotIndex:
    """A materialized ``table`` of ``vec_id``, ``vector`` and its ``distances`` to the ``pivots``.

    Vectors are integer arrays, and shorter ones are zero-padded. A candidate or query row is dropped
    if its id, its vector or any component is null, or if its squared norm doesn't fit in 64 bits.
    Other columns are ignored.
    """

    table: DataFrame
    pivots: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, num_pivots: int = 32) -> "PivotIndex":
        """Build the index. Pivots are selected from a sample, which affects speed but not results."""
        ship_library(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors)
        dim = max(valid_df.agg(F.max(size("vector"))).first()[0] or 0, 1)
        padded_df = _resize_vectors(valid_df, dim)
        sample = (
            padded_df.orderBy(xxhash64("vec_id", "vector"))
            .limit(PIVOT_SAMPLE)
            .toArrow()
        )
        pivots = _select_farthest_pivots(
            _to_matrix(sample["vector"].combine_chunks(), dim), num_pivots
        )
        return cls(
            materialize(_with_pivot_distances(padded_df, pivots), "pivot-table"), pivots
        )

    def search(
        self, queries: DataFrame, k: int, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the inner product, and ties are broken by the smaller id. Rows with the query's
        own id are excluded. Queries are deduplicated, but candidates are not. Queries are broadcast
        in blocks of ``block_bytes``, one block at a time, so the index is never shuffled.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        num_pivots, dim = self.pivots.shape
        distinct_df = _resize_vectors(_filter_valid_vectors(queries), dim).distinct()
        numbered_df = with_row_number(distinct_df, "number", ["vec_id", "vector"])
        prepared_df = materialize(
            _with_pivot_distances(numbered_df, self.pivots), "queries"
        )
        block_rows = max(1, block_bytes // (8 * (num_pivots + dim + 2)))
        spark = queries.sparkSession
        num_queries = prepared_df.count()
        if not num_queries:
            return create_local_df(spark, [], RESULT_SCHEMA)
        results_path = str(scratch_folder(spark, "neighbours") / "rows")
        for offset in range(0, num_queries, block_rows):
            block = prepared_df.filter(
                col("number").between(offset + 1, offset + block_rows)
            )
            self._answer(block.toArrow(), k, results_path)
        return spark.read.schema(RESULT_SCHEMA).parquet(results_path)

    def _answer(self, block: pa.Table, k: int, results_path: str) -> None:
        """Search one block of queries and append the matches to ``results_path``.

        Appending to one table keeps the final plan to a single scan for any number of blocks.
        """
        pivot_shape = self.pivots.shape
        query_points = Points.of(block.combine_chunks().to_batches()[0], pivot_shape)
        queries_broadcast = self.table.sparkSession.sparkContext.broadcast(query_points)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = queries_broadcast.value
            collectors = [TopK(queries, row, k) for row in range(len(queries.ids))]
            for batch in batches:
                candidates = Points.of(batch, pivot_shape).narrowed_for(queries)
                for collector in collectors:
                    collector.offer(candidates)
            query_indices = np.repeat(
                np.arange(len(collectors)), [len(c.ids) for c in collectors]
            )
            yield pa.record_batch(
                {
                    "query": query_indices,
                    "query_id": queries.ids[query_indices],
                    "vec_id": np.concatenate([c.ids for c in collectors]),
                    "score": np.concatenate([c.scores for c in collectors]),
                }
            )

        schema = "query long, query_id long, vec_id long, score long"
        rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        (
            self.table.mapInArrow(search_partition, schema)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
            .write.parquet(results_path, mode="append")
        )
        queries_broadcast.destroy()


class Points(NamedTuple):
    """An in-memory batch of index rows. ``distances`` has shape ``(num_pivots, num_points)``."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, pivot_shape: tuple[int, int]) -> "Points":
        vectors = _to_matrix(batch["vector"], pivot_shape[1])
        distances = np.ascontiguousarray(
            _to_matrix(batch["distances"], pivot_shape[0]).T
        )
        squared_norms = np.square(vectors, dtype=np.float64).sum(1)
        return cls(batch["vec_id"].to_numpy(), vectors, squared_norms, distances)

    def narrowed_for(self, queries: "Points") -> "Points":
        """Cast the vectors to the fastest dtype that keeps inner products with ``queries`` exact."""
        max_squared_norm = max(self.squares.max(initial=0), queries.squares.max())
        dtype = next(
            dt for dt, limit in EXACT_INTEGER_LIMITS.items() if max_squared_norm < limit
        )
        return self._replace(vectors=self.vectors.astype(dtype))


class TopK:
    """Collects the top k candidates for one query. ``scored`` counts the candidates evaluated."""

    def __init__(self, queries: Points, row: int, k: int):
        self.queries, self.row, self.k = queries, row, k
        self.ids = self.scores = np.empty(0, np.int64)
        self.scored = 0

    def offer(self, candidates: Points) -> None:
        """Score ``candidates`` by descending upper bound, quadrupling the batch size each time."""
        bounds = self._upper_bounds(candidates)
        query_id = self.queries.ids[self.row]
        query_vector = self.queries.vectors[self.row].astype(candidates.vectors.dtype)
        pending = np.flatnonzero((bounds >= self._bar) & (candidates.ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        batch_size = 4 * self.k
        while len(pending) and bounds[pending[0]] >= self._bar:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            scores = candidates.vectors.take(batch, axis=0) @ query_vector
            self._merge(candidates.ids[batch], scores.astype(np.int64))
            batch_size *= 4

    @property
    def _bar(self) -> int | float:
        """The minimum score needed to enter the top k. An equal score can still win on id."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def _upper_bounds(self, candidates: Points) -> np.ndarray:
        query_dists = self.queries.distances[:, self.row, None]
        diffs = candidates.distances - query_dists
        min_dists = np.abs(diffs, out=diffs).max(0).astype(np.float64)
        sum_squares = self.queries.squares[self.row] + candidates.squares
        return (sum_squares - min_dists**2) / 2 + MARGIN * (
            sum_squares + float(query_dists.max()) ** 2
        )

    def _merge(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.scored += len(ids)
        eligible = scores >= self._bar
        ids = np.append(self.ids, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH))


def _resize_vectors(df: DataFrame, dim: int) -> DataFrame:
    padded = concat("vector", array_repeat(lit(0).cast("long"), dim - size("vector")))
    return df.withColumn("vector", F.slice(padded, 1, dim))


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("array<float>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, pivots.shape[1]).astype(np.float64)
        dist_matrix = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(offsets, dist_matrix.astype(np.float32).ravel())

    return df.withColumn("distances", compute_distances("vector"))


def _to_matrix(list_array: pa.Array, dim: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), dim)


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_dists = np.linalg.norm(sample.astype(np.float64), axis=1)
    while len(pivots) < num_pivots and min_dists.any():
        pivots.append(sample[min_dists.argmax()].astype(np.float64))
        min_dists = np.minimum(min_dists, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.array(pivots)
