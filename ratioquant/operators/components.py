"""Find connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for the graph with undirected edges ``(node, neighbour)``.

    The root is the smallest node in the component. Root nodes have no row of their own.
    """
    max_node = F.greatest("node", "neighbour")
    min_node = F.least("node", "neighbour")
    edges = materialize(
        edges.filter(max_node != min_node)
        .select(max_node.alias("node"), min_node.alias("neighbour"))
        .distinct()
    )
    while True:
        num_edges, num_unconverged = _progress(edges)
        if not num_unconverged:
            return edges.withColumnRenamed("neighbour", "root")
        edges = materialize(_small_star(_large_star(edges), num_edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))
    )


def _progress(edges: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes that are neither the centre nor a leaf of a star."""
    num_smaller_neighbours = F.count_if(F.col("neighbour") < F.col("node"))
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(num_smaller_neighbours.alias("downward"), F.count("*").alias("degree"))
    )
    return degrees.agg(
        F.sum("downward"), F.count_if((F.col("downward") > 0) & (F.col("degree") > 1))
    ).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node in its neighbourhood.

    Edges point from the larger node to the smaller, so this is a lookup join on the smaller endpoint,
    which avoids collecting all edges of a star's centre in one task.
    """
    min_neighbours = edges.groupBy(F.col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("smallest")
    )
    joined = join_dimension(edges, min_neighbours, ["neighbour"])
    return joined.select("node", F.coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = group_by(edges, "node", at_most=count).attach(
        edges, smallest=F.min("neighbour")
    )
    new_edges = edges_with_min.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        F.col("smallest").alias("neighbour"),
    )
    return new_edges.filter(F.col("node") != F.col("neighbour")).distinct()
