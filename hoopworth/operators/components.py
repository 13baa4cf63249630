"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the length of the longest chain, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hoopworth.operators.relational import skew_aware_join
from hoopworth.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``node``, ``other``) to its ``root``, the smallest node in its component.

    Root nodes and nodes that only have self-loops are omitted from the result.
    """
    oriented_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = skew_aware_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "other"),
        ["other"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(least, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS down), struct(other AS node, 0 AS down)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), count("*").alias("degree")
    )
    return degrees.filter("down = 1 AND degree > 1").isEmpty()
