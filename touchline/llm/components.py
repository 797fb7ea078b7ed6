"""Connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import broadcast_if_small, stage


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each `node` of a materialised edge list (two same-typed columns) with its `component`.

    The label is the smallest reachable node. That node has no output row, and neither do isolated nodes.

    Each iteration hooks every node to its smallest neighbour, shortcuts that edge by one step, and moves the node's
    other edges to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve in every iteration and the
    edge count never grows. Adjacency lists are never collected, so a component may contain any fraction of the nodes.
    """
    edges_df = _orient_edges(links_df)
    while not (parents_df := _find_parents(edges_df)).filter("unsettled").isEmpty():
        parents_df = broadcast_if_small(parents_df.drop("unsettled"))
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("lower", "above"), "lower", "left"
        )
        edges_df = _orient_edges(
            joined_df.selectExpr(
                "if(lower = parent, node, parent) as a", "coalesce(above, lower) as b"
            )
        )
        edges_df = stage(edges_df, "edges")
    return parents_df.select("node", F.col("parent").alias("component"))


def _orient_edges(links_df: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint (`node`) to its smaller one (`lower`), dropping self-loops."""
    edges_df = links_df.select(
        F.greatest(*links_df.columns).alias("node"),
        F.least(*links_df.columns).alias("lower"),
    )
    return edges_df.filter("node != lower")


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Find each node's `parent`, its smallest lower neighbour. A node is `unsettled` while it has other neighbours."""
    neighbours_df = edges_df.selectExpr(
        "inline(array(struct(node, lower as other), struct(lower as node, node as other)))"
    )
    nodes_df = neighbours_df.groupBy("node").agg(
        F.min("other").alias("parent"), F.max("other").alias("last")
    )
    return stage(
        nodes_df.filter("parent < node").selectExpr(
            "node", "parent", "parent != last as unsettled"
        ),
        "parents",
    )
