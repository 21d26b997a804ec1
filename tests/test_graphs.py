"""Test zone PageRank and travel times against matrix-power and Floyd-Warshall references."""

import random

import numpy as np
import pytest

from farehouse.operators.frames import create_local_df
from farehouse.operators.graphs import compute_shortest_paths, compute_pagerank
from farehouse.queries import with_shared_sql
from farehouse.queries.analytics import zone_flow_rank, zone_travel_times
from tests.building import values
from tests.comparing import run_sql

Edges = dict[tuple[int, int], int]

ROUTES_SQL = with_shared_sql("""
    SELECT pickup_location_id AS a, dropoff_location_id AS b, count(*) AS trips,
        count(trip_duration_mins) AS timed, quantile_disc(trip_duration_mins, 0.5) AS minutes
    FROM clean
    WHERE a IN (SELECT locationid FROM zone_lookup) AND b IN (SELECT locationid FROM zone_lookup)
    GROUP BY ALL
    """)


def compute_stationary_distribution(
    nodes: list[int], edges: Edges, damping: float
) -> dict[int, float]:
    if not nodes:
        return {}
    weights = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0], strict=True)
    )


def floyd_warshall(edges: Edges) -> list[tuple[int, int, int, int]]:
    min_costs = {pair: (length, 1) for pair, length in edges.items()}
    for via in {node for pair in edges for node in pair}:
        incoming = [(src, cost) for (src, dst), cost in min_costs.items() if dst == via]
        outgoing = [(dst, cost) for (src, dst), cost in min_costs.items() if src == via]
        for src, in_cost in incoming:
            for dst, out_cost in outgoing:
                cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
                min_costs[src, dst] = min(cost, min_costs.get((src, dst), cost))
    return sorted(
        (src, dst, *cost) for (src, dst), cost in min_costs.items() if src != dst
    )


def generate_random_edges(nodes: list[int], count: int, weights: list[int]) -> Edges:
    rng = random.Random(0)
    return {tuple(rng.sample(nodes, 2)): rng.choice(weights) for _ in range(count)}


def create_edges_df(spark, edges: Edges, weight_column: str):
    rows = [(*pair, value) for pair, value in edges.items()]
    return create_local_df(
        spark, rows, f"origin smallint, target smallint, {weight_column} int"
    )


def test_pagerank_with_dangling_nodes_and_extreme_ids(spark):
    nodes = [-32_768, 0, 1, 2, 3, 32_767, 7, 100_000]
    edges = generate_random_edges(nodes[:5], 10, [1, 5, 900]) | {
        (1, 1): 3,
        (2, 32_767): 4,
    }
    nodes_df = create_local_df(spark, zip(nodes), "node bigint")
    scores_df = compute_pagerank(
        create_edges_df(spark, edges, "weight"), nodes_df, 0.3, 1e-9
    )
    expected = compute_stationary_distribution(nodes, edges, 0.3)
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-8)


def test_shortest_paths_with_zero_and_max_int_edge_lengths(spark):
    edges = generate_random_edges(
        [-32_768, *range(10), 32_767], 26, [0, 1, 2, 3, 2**31 - 1]
    )
    paths_df = compute_shortest_paths(create_edges_df(spark, edges, "length"))
    assert values(paths_df, *paths_df.columns) == floyd_warshall(edges)


def test_zone_flow_rank_matches_stationary_distribution(spark, folder):
    zone_ids = run_sql("SELECT locationid FROM zone_lookup", folder)[
        "locationid"
    ].to_pylist()
    edges = {
        (row["a"], row["b"]): row["trips"]
        for row in run_sql(ROUTES_SQL, folder).to_pylist()
    }
    scores = dict(values(zone_flow_rank(spark, folder), "location_id", "score"))
    assert scores == pytest.approx(
        compute_stationary_distribution(zone_ids, edges, 0.85), rel=1e-9
    )


def test_zone_travel_times_match_shortest_paths(spark, folder):
    edges = {
        (row["a"], row["b"]): row["minutes"]
        for row in run_sql(ROUTES_SQL, folder).to_pylist()
        if row["timed"] >= 3 and row["a"] != row["b"]
    }
    travel_times_df = zone_travel_times(spark, folder)
    assert values(travel_times_df, *travel_times_df.columns) == floyd_warshall(edges)
