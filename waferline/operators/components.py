"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains
converge in a logarithmic number of iterations and the edge list never grows. A node's neighbours
are only aggregated to their minimum, so a large component does not produce an oversized task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import join_aggregates
from waferline.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given a two-column edge list.

    Root nodes, including isolated nodes, have no output row.
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    checkpointer = IterationCheckpointer()
    current_edges = checkpointer.store(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.store(_small_star(_large_star(current_edges)))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined_df = join_aggregates(edges, min_neighbours, ["root"])
    return joined_df.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_aggregates(edges, min_neighbours, ["node"])
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("degree"))
    )
    return node_stats.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
