"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from millwright.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, return each non-root `node` with the smallest node in its component as `root`.

    The number of iterations is logarithmic in the component size. Neighbours are reduced to their minimum before the
    shuffle and never collected into a list, and adaptive query execution handles join skew from high-degree nodes.
    """
    node, other = col("node"), col("other")
    directed_edges = (
        edges.filter(node != other)
        .select(greatest(node, other), least(node, other))
        .toDF("node", "other")
    )
    while True:
        directed_edges = materialize(directed_edges.distinct())
        symmetric_edges = directed_edges.union(directed_edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            least(F.min(other), node).alias("low"), count("*").alias("degree")
        )
        if node_stats.filter((col("low") < node) & (col("degree") > 1)).isEmpty():
            return directed_edges.select("node", other.alias("root"))

        local_minima = node_stats.select(node.alias("other"), "low")
        large_star = materialize(
            directed_edges.join(local_minima, "other").select(
                "node", col("low").alias("other")
            )
        )
        min_neighbours = large_star.groupBy("node").agg(F.min(other).alias("low"))
        rewired_edges = (
            large_star.join(min_neighbours, "node")
            .filter(other != col("low"))
            .select("other", "low")
        )
        directed_edges = min_neighbours.union(rewired_edges).toDF("node", "other")
