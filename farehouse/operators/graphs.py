"""PageRank and shortest paths on the zone graph.

Edges stay distributed, and each iteration is a join. Node ids are ``smallint``, so there are at
most 65,536 nodes and one value per node is always small enough to broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from farehouse.operators.frames import materialize, union_all

TOLERANCE = 1e-13

_MAX_NODES = 1 << 16
_MIN_NODE_ID = -(_MAX_NODES // 2)
_NODE_IDS = np.arange(_MIN_NODE_ID, _MIN_NODE_ID + _MAX_NODES, dtype=np.int16)


def compute_pagerank(
    edges: DataFrame, nodes: DataFrame, damping: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each ``node``'s PageRank by power iteration and add it to ``nodes`` as ``score``.

    ``edges`` has one row per ``origin`` and ``target``, both in ``nodes``, with a ``weight``. A
    node's score is the sum of its incoming contributions plus an equal share of the teleport mass.
    """
    edges = materialize(edges, "edges")
    out_weights_df = edges.groupBy("origin").agg(F.sum("weight").alias("leaving"))
    probability = (damping * col("weight") / col("leaving")).alias("chance")
    transitions_df = materialize(
        edges.join(out_weights_df, "origin").select("origin", "target", probability),
        "steps",
    )
    node_count = max(nodes.count(), 1)

    def with_scores(df: DataFrame, node_col: str, inflow: np.ndarray) -> DataFrame:
        inflow_table = pa.table(
            {node_col: _NODE_IDS[inflow > 0], "amount": inflow[inflow > 0]}
        )
        teleport = float(1 - inflow.sum()) / node_count
        joined_df = df.join(
            broadcast(df.sparkSession.createDataFrame(inflow_table)), node_col, "left"
        )
        return joined_df.select(
            *df.columns, (coalesce("amount", lit(0)) + teleport).alias("score")
        )

    prev_inflow, inflow = np.ones(_MAX_NODES), np.zeros(_MAX_NODES)
    while np.abs(inflow - prev_inflow).sum() > tolerance:
        scored_df = with_scores(transitions_df, "origin", inflow)
        contribs = (
            scored_df.groupBy("target")
            .agg(expr("sum(score * chance) AS amount"))
            .toArrow()
        )
        prev_inflow, inflow = inflow, np.zeros(_MAX_NODES)
        inflow[contribs["target"].to_numpy().astype(int) - _MIN_NODE_ID] = contribs[
            "amount"
        ]
    return with_scores(nodes, "node", inflow)


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by ``length``, breaking ties by fewest ``hops``.

    ``edges`` has one row per ``origin`` and ``target``, no self-loops, and a non-negative ``int``
    ``length``. Unreachable pairs are omitted. Each iteration extends the newly improved paths by
    one edge, until no path improves.
    """
    # A shortest path has fewer hops than there are nodes, so (length, hops) packs into one sort key.
    cost_sql = f"length * {_MAX_NODES}L + 1 AS cost"
    edge_costs_df = materialize(edges.selectExpr("origin", "target", cost_sql), "edges")
    next_edges_df = edge_costs_df.selectExpr(
        "origin AS target", "target AS next_target", "cost AS next_cost"
    )
    paths_df = edge_costs_df.withColumn("improved", lit(True))
    while not paths_df.filter("improved").isEmpty():
        candidates_df = (
            paths_df.filter("improved")
            .join(next_edges_df, "target")
            .filter("origin <> next_target")
            .selectExpr("origin", "next_target AS target", "cost + next_cost AS offer")
        )
        merged_df = (
            union_all([paths_df, candidates_df])
            .groupBy("origin", "target")
            .agg(
                expr("least(min(cost), min(offer)) AS cost"),
                F.min("cost").alias("before"),
            )
            .selectExpr(
                "origin", "target", "cost", "cost IS DISTINCT FROM before AS improved"
            )
        )
        paths_df = materialize(merged_df, "paths")
    return paths_df.selectExpr(
        "origin",
        "target",
        f"cost DIV {_MAX_NODES} AS length",
        f"int(cost % {_MAX_NODES}) AS hops",
    )
