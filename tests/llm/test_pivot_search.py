"""Test top-k search against brute-force pairwise scoring."""

from math import inf, nan

import numpy as np
import pytest

from farehouse.llm.pivot_search import PivotIndex, Points, TopK, quantised
from farehouse.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from farehouse.operators.frames import create_local_df
from tests.building import values
from tests.comparing import assert_tables_equal
from tests.llm.corpus import run_corpus_sql, with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = [
            (-int(v @ vectors[query_id]), n)
            for n, v in enumerate(vectors)
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-1_000, 1_000, (30, 12))
    return centres[rng.integers(30, size=count)] + rng.integers(-20, 20, (count, 12))


@pytest.mark.parametrize(
    "vectors",
    [
        clustered(600),
        np.random.default_rng(1).integers(-1, 2, (600, 3)),
        10**4 + np.random.default_rng(2).integers(-2, 3, (600, 4)),
        10**9 + np.random.default_rng(2).integers(-2, 3, (600, 4)),
        np.array(
            [[3, 1] if n % 20 == 0 else [10**9 + n % 7, n % 5] for n in range(600)]
        ),
        np.outer(np.random.default_rng(3).integers(10**8, 10**8 + 50, 600), [3, 4]),
    ],
    ids=[
        "clustered",
        "full of ties",
        "scores beyond floats",
        "scores beyond doubles",
        "short queries and long candidates",
        "on a line, where bounds are tight",
    ],
)
def test_search_is_exact_across_partitions_and_query_blocks(spark, vectors):
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).repartition(3)
    result_df = PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), k=7, block_bytes=6_000
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        vectors, range(0, 600, 20), 7
    )


def test_pivots_prune_most_candidates_for_clustered_vectors(spark):
    index = PivotIndex.build(
        create_local_df(spark, enumerate(clustered(3_000).tolist()), VECTORS_SCHEMA)
    )
    points = Points.of(
        index.table.toArrow().combine_chunks().to_batches()[0], index.pivots.shape
    )
    searches = [TopK(points, row, 5) for row in range(50)]
    for search in searches:
        search.offer(points)
    assert np.mean([search.scored for search in searches]) < 0.1 * 3_000


def test_search_skips_invalid_vectors_and_keeps_duplicate_candidates(spark):
    valid_rows = [(1, [1.0, -0.1]), (2, [0.5]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (None, [1.0]),
        (4, None),
        (5, [None]),
        (6, [nan]),
        (7, [-inf]),
        (8, [1e30]),
    ]
    vectors_df = create_local_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_colliding_columns(vectors_df).withColumn(
        "vector", quantised("embedding", 4)
    )
    assert values(
        PivotIndex.build(vectors_df).search(vectors_df.filter("vec_id <> 3"), k=5),
        *RESULT_COLUMNS,
    ) == [
        (1, 1, 2, 8),
        (1, 2, 2, 8),
        (1, 3, 3, 0),
        (2, 1, 1, 8),
        (2, 2, 3, 0),
    ]


def test_empty_queries_or_empty_index_return_no_rows(spark):
    non_empty_df, empty_df = (
        create_local_df(spark, rows, VECTORS_SCHEMA) for rows in ([(1, [2])], [])
    )
    assert PivotIndex.build(empty_df).search(non_empty_df, k=5).collect() == []
    assert PivotIndex.build(non_empty_df).search(empty_df, k=5).collect() == []


def test_sample_embeddings_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(NEAREST_EMBEDDINGS_SQL, sample_folder)
    assert_tables_equal(nearest_embeddings(spark, sample_folder), expected)
