"""Connected components of duplicates, merged within each task first and then across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.components import connected_components
from waferline.operators.joins import join_aggregates


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into `roots` in place, mapping each index to the smallest in its component.

    A task that outputs only these roots emits at most one edge per node, regardless of how many
    node pairs are connected.
    """
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_roots(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add `root`, shared by rows whose `node_col` values are equal or in the same component."""
    roots_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    return df.join(roots_df, node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )


def with_component_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id`, the minimum `id_col` per root. Rows with a null root are singletons."""
    component_ids_df = (
        df.filter(F.col("root").isNotNull())
        .groupBy("root")
        .agg(F.min(id_col).alias("component_id"))
    )
    labelled_df = join_aggregates(df, component_ids_df, ["root"])
    return labelled_df.withColumn("component_id", F.coalesce("component_id", id_col))
