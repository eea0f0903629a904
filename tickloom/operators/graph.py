"""Connected components by star contraction (Kiveris et al., Connected Components in MapReduce and Beyond)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom import scratch


def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Roots themselves have no row.

    Edges are redirected towards smaller nodes until every component is a star. The number of iterations grows
    with the logarithm of a component's size, not with its diameter, and no iteration collects the
    adjacency list of a high-degree node.
    """
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = scratch.materialize(
        edges.filter(col("node") != col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = scratch.materialize(
            _apply_small_star(_apply_large_star(edges)), "edges"
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter((col("hangs") == 1) & (col("degree") > 1)).isEmpty()
