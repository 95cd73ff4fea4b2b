"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.salting import with_group_min
from clinmart.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only larger neighbours or a single edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
    )
    return node_stats.filter("links > 1 AND least < node").count() == 0


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to the minimum of its neighbourhood.
    Small-star does the same for the node and its smaller neighbours.
    """
    larger_neighbours = with_group_min(
        _symmetrize_edges(edges), "node", "other"
    ).filter("other > node")
    large_star = larger_neighbours.selectExpr(
        "other AS node", "least(node, least) AS other"
    )
    small_star = with_group_min(large_star, "node", "other").selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
    return small_star.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, return each `node` with the smallest node in its component as `other`.

    The smallest node of a component has no row. Every iteration is materialized, and the number of
    iterations is logarithmic in the size of the largest component.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    stars = materialize(oriented_edges.filter("node <> other").distinct())
    while not _is_star_forest(stars):
        stars = materialize(_contract_stars(stars))
    return stars
