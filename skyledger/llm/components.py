"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), using only joins and aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to ``root``, the minimum ID in its component. ``pairs`` is a two-column edge list.

    The edge count never grows, and the number of iterations is logarithmic in the length of the longest path.
    Aggregates are materialized before joining so adaptive query execution can handle skew from high-degree nodes.
    """
    edges = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS root")
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        adjacency = edges.toDF("node", "other").union(edges.select("root", "id"))
        nodes = adjacency.groupBy("node").agg(
            F.expr("least(node, min(other)) AS lowest"),
            F.expr("count_if(other < node) + max(int(other > node)) = 1 AS in_star"),
        )
        nodes = materialize(nodes, "nodes")
        if nodes.filter("NOT in_star").isEmpty():
            return edges

        # Large-star links each node's larger neighbours to its neighbourhood minimum; small-star links the smaller ones.
        large_star = (
            adjacency.filter("other > node")
            .join(nodes, "node")
            .selectExpr("other AS id", "lowest AS root")
        )
        large_star = materialize(large_star, "large-stars")
        min_roots = materialize(
            large_star.groupBy("id").agg(F.min("root").alias("lowest")), "small-stars"
        )
        relinked_edges = (
            large_star.join(min_roots, "id")
            .filter("root != lowest")
            .select("root", "lowest")
        )
        edges = min_roots.union(relinked_edges).toDF("id", "root")
