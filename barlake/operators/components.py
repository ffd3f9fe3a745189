"""Connected components of a graph given as an edge list.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): large-star and
small-star steps alternate until each component is a star centred on its minimum node. Each iteration
roughly halves the length of a path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from barlake.operators.skew import with_group_aggregates
from barlake.workspace import checkpoint, drop_staged_table, stage_table


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    Root nodes have no row of their own.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        # A checkpoint would keep Spark's size estimate, which each join squares until query planning stalls.
        edges = stage_table(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        large_star_edges = checkpoint(_large_star(edges))
        drop_staged_table(edges)
        edges = _small_star(large_star_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = _with_min_neighbour(_to_bidirectional_edges(edges))
    return neighbours.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges.toDF("node", "neighbour"))
    source_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return neighbours.select(source_node.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    by_node = _to_bidirectional_edges(edges).groupBy("node")
    degrees = by_node.agg(
        count("*").alias("all"),
        count_if(col("neighbour") < col("node")).alias("lesser"),
    )
    return degrees.filter((col("lesser") > 0) & (col("all") > 1)).isEmpty()


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "neighbour", F.min("neighbour").alias("least")
    )
