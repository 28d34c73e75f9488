"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckonry.functions.expressions import named_columns
from reckonry.llm.workspace import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to its component's minimum node as ``root``.

    The root itself has no output row. Iterations grow logarithmically with the longest path, and
    a node's neighbours are only aggregated or joined, never collected into a list.
    """
    oriented_df = edges_df.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges_df = workspace.store(oriented_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = workspace.store(
            _small_star(
                workspace.store(_large_star(edges_df, workspace)), workspace
            ).distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.selectExpr(
        "posexplode(array(root, node)) AS (points, node)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *named_columns(points="max(points)", degree="count(*)")
    )
    return degrees_df.filter("points = 1 AND degree > 1").count() == 0


def _min_neighbours(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.lookup(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df, workspace).withColumnRenamed(
        "node", "root"
    )
    return edges_df.join(min_neighbours_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return edges_df.join(_min_neighbours(edges_df, workspace), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
