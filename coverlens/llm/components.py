"""Connected components by alternating star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.operators.joins import lookup_join
from coverlens.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``; roots are omitted.

    ``edges`` holds the endpoints of each edge in the columns ``node`` and ``peer``. The number of
    iterations for a long chain is logarithmic in its length. Each iteration is materialized, and
    high-degree nodes are salted.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    edges = oriented_edges.filter("node != peer")
    while True:
        parents = _compute_parents(edges, scratch)
        if _is_star_forest(parents):
            return parents.select("node", "root")
        # Small-star: connect each node's smaller neighbours to the smallest of them.
        edges = scratch.table(
            lookup_join(edges, parents, ["node"], "inner")
            .selectExpr("if(peer = root, node, peer) AS node", "root AS peer")
            .distinct()
        )
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        peer_parents = _compute_parents(edges, scratch).selectExpr(
            "node AS peer", "root"
        )
        relinked = lookup_join(edges, peer_parents, ["peer"]).selectExpr(
            "node", "coalesce(root, peer) AS peer"
        )
        edges = scratch.table(relinked)


def _compute_parents(edges: DataFrame, scratch: Scratch) -> DataFrame:
    aggregates = F.expr("min(peer) AS root"), F.expr("min(peer) < max(peer) AS forked")
    return scratch.table(edges.groupBy("node").agg(*aggregates))


def _is_star_forest(parents: DataFrame) -> bool:
    """Check that each node has at most one smaller neighbour, and that this neighbour is a root."""
    roles = "stack(2, node, true, forked, root, false, true) AS (id, child, hub)"
    nodes = (
        parents.selectExpr(roles)
        .groupBy("id")
        .agg(F.expr("any(child) AND any(hub) AS busy"))
    )
    return nodes.filter("busy").count() == 0
