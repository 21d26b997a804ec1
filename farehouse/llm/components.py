"""Connected components using alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from farehouse.operators.frames import materialize
from farehouse.operators.joins import join_lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (the minimum reachable id), omitting root nodes.

    ``pairs`` is an edge list with two integer id columns. The number of iterations is logarithmic
    in the length of the longest path. Each iteration uses only min aggregations and joins, so no
    task has to hold a node's adjacency list in memory.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = materialize(edges.filter("node <> parent").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_merge_parents(_shortcut_edges(edges)).distinct(), "edges")
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_lookup(edges, _min_parents(edges), ["node"], "inner")
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, has_child)"
    )
    totals = roles.groupBy("id").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return totals.filter("roles > 1").count() == 0
