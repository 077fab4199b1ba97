"""Connected components of an edge list, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerline.llm.support.tables import Workspace
from ledgerline.partitioning.lookup import join_lookup


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest node) as ``parent``.

    ``edges`` has the same two columns, with the smaller ID as ``parent``. Each iteration attaches
    a node and its smaller neighbours to the smallest neighbour's parent, which halves long paths.
    The algorithm converges when the edges form a star forest.
    """
    edges = workspace.store(edges)
    while not _is_star_forest(edges):
        parents = workspace.store(
            edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        grandparents = parents.selectExpr("node AS smallest", "smallest AS above")
        with_min_parent = join_lookup(edges, parents, ["node"], "inner")
        edges = workspace.store(
            join_lookup(with_min_parent, grandparents, ["smallest"], "left")
            .selectExpr(
                "explode(array(node, parent)) AS child",
                "coalesce(above, smallest) AS top",
            )
            .where("child != top")
            .distinct()
            .toDF("node", "parent")
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, upwards)")
    degrees = endpoints.groupBy("node").agg(
        F.max("upwards").alias("upwards"), count("*").alias("links")
    )
    return degrees.where("upwards = 1 AND links > 1").isEmpty()
