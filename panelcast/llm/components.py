"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from panelcast.llm.joins import with_group_aggregates
from panelcast.sources.folders import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    return bounds.where("least < node AND least < most").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", least=F.min("neighbour")
    )
    return edges_with_min.where("neighbour > node").selectExpr(
        "neighbour AS high", "least(least, node) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(edges, ["high"], "low", least=F.min("low"))
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the component's minimum node.

    Minimum nodes and isolated nodes have no output row. Each iteration is materialized to shared storage and
    never has more edges than the input. The number of iterations is logarithmic in the longest path length.
    """
    canonical_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = materialize(canonical_edges.where("low < high").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "component")
