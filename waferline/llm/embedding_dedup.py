"""Exact near-duplicate detection for embeddings.

Identical vectors are deduplicated into one weighted point. The points are partitioned into cells of
bounded size (`embedding_cells`), each cell is indexed with a cover tree (`cover_tree`), and tasks
run a dual-tree traversal on every cell pair that was not pruned. They emit neighbour counts and
spanning edges, never the matching pairs themselves.

Pruning effectiveness depends on the data. Clustered vectors, or ones of low intrinsic dimension,
leave few candidate pairs; uniformly distributed high-dimensional vectors leave nearly all of them,
making the cost quadratic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.numbers import is_finite, false_if_null
from waferline.llm.classes import merge_components, with_component_ids, with_roots
from waferline.llm.cover_tree import CoverTree, DualTraversal, cosine_to_euclidean
from waferline.llm.embedding_cells import (
    assign_tiles,
    vectors_to_matrix,
    split_into_cells,
)
from waferline.llm.rows import as_id
from waferline.llm.tasks import concat_ranges
from waferline.scratch import materialize

MAX_CELL_SIZE = 8192
CELL_INDEX_SCHEMA = "cell string, nodes array<bigint>, copies array<bigint>, tree binary, n_bytes bigint"
MATCHES_SCHEMA = "node bigint, neighbours bigint, root bigint"


def find_embedding_components(
    embeddings: DataFrame, threshold: float = 0.9, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of `embeddings`.

    Two rows match if the cosine similarity of their `embedding`, in double precision, is at least
    `threshold`. n_links counts the other rows that a row matches, component_id is the smallest
    vec_id in its connected component, and kept is true if that is the row's own vec_id.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Vectors of different dimensions never match. Duplicate rows are all returned and match each
    other. A row with a null vec_id matches as usual, but is kept only if its component has no id.
    Other columns are ignored, and empty input gives an empty result. Each task holds two bounded
    bands of cells with up to `max_cell` vectors per cell; lower it for very high dimensions.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    prepared = _prepare_vectors(embeddings)
    by_digest = prepared.filter(F.col("vector").isNotNull()).groupBy("digest")
    deduplicated = by_digest.agg(
        F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    vectors = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    matches = materialize(_traverse(vectors, threshold, max_cell))

    # Every point matches itself, so subtract 1 to count a row's duplicates but not the row.
    degrees = matches.groupBy("node").agg((F.sum("neighbours") - 1).alias("n_links"))
    members = prepared.join(vectors.join(degrees, "node"), "digest", "left")
    members = materialize(members.select("vec_id", "node", "n_links"))
    members_with_roots = with_roots(members, "node", matches.select("node", "root"))
    return with_component_ids(members_with_roots, "vec_id").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select vec_id, the vector (null if invalid), and its 128-bit digest to use as a join key."""
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    all_finite = F.forall(vector, lambda x: false_if_null(is_finite(x)))
    is_nonzero = F.exists(vector, lambda x: x != 0)
    valid_vector = F.when(all_finite & is_nonzero, vector)
    digest = F.struct(*[F.xxhash64(F.lit(seed), "vector") for seed in (1, 2)])
    return embeddings.select(as_id("vec_id"), valid_vector.alias("vector")).withColumn(
        "digest", digest
    )


def _traverse(vectors: DataFrame, threshold: float, max_cell: int) -> DataFrame:
    points, pairs = split_into_cells(vectors, cosine_to_euclidean(threshold), max_cell)
    indexes = materialize(
        points.groupBy("cell").applyInArrow(_index_cell, CELL_INDEX_SCHEMA)
    )

    def traverse(tile: pa.Table) -> pa.Table:
        return _traverse_tile(tile, threshold)

    return (
        assign_tiles(indexes, pairs)
        .groupBy("tile")
        .applyInArrow(traverse, MATCHES_SCHEMA)
    )


def _index_cell(points: pa.Table) -> pa.Table:
    tree = CoverTree.build(vectors_to_matrix(points["vector"]))
    tree_bytes = tree.to_bytes()
    return pa.table(
        {
            "cell": points["cell"][:1],
            "nodes": [points["node"].to_numpy()[tree.order]],
            "copies": [points["copies"].to_numpy()[tree.order]],
            "tree": [tree_bytes],
            "n_bytes": [len(tree_bytes)],
        }
    )


class _NeighbourCounter:
    """One side of a dual-tree traversal, with per-node counts of matching rows on the other."""

    def __init__(self, index: pa.StructScalar) -> None:
        self.tree = CoverTree.from_bytes(index["tree"].as_py())
        self.nodes = index["nodes"].values.to_numpy()
        row_offsets = np.pad(np.cumsum(index["copies"].values.to_numpy()), (1, 0))
        self.rows_below = row_offsets[self.tree.end] - row_offsets[self.tree.begin]
        self.met = np.zeros_like(self.rows_below)

    def by_point(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the points under each matched node, with that node's centre and match count."""
        matched = np.flatnonzero(self.met)
        begin = self.tree.begin[matched]
        end = self.tree.end[matched]
        points, range_indices = concat_ranges(begin, end - begin)
        return points, begin[range_indices], self.met[matched][range_indices]


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Traverse all cell pairs in a tile and aggregate the results to one row per matched point."""
    indexes = dict(zip(tile["cell"].to_pylist(), tile.to_struct_array(), strict=True))
    batches = [
        _match_cell_pair(
            _NeighbourCounter(index),
            _NeighbourCounter(indexes[partner]),
            cell == partner,
            threshold,
        )
        for cell, index in indexes.items()
        for partner in index["partners"].as_py()
    ]
    points, match_counts, local_roots = [
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    ]
    nodes, positions = np.unique_inverse(points)
    roots = np.arange(len(nodes))
    neighbours = np.zeros(len(nodes), np.int64)
    np.add.at(neighbours, positions, match_counts)
    merge_components(roots, positions, np.searchsorted(nodes, local_roots))
    return pa.table({"node": nodes, "neighbours": neighbours, "root": nodes[roots]})


def _match_cell_pair(
    left: _NeighbourCounter,
    right: _NeighbourCounter,
    is_self_join: bool,
    threshold: float,
) -> pa.RecordBatch:
    """Return the neighbour count and component root of each matched point in a cell pair.

    A self-join finds every match in both directions, so only its left side is counted.
    """
    sides = [left] if is_self_join else [left, right]
    nodes = np.concatenate([side.nodes for side in sides])
    right_offset = len(nodes) - len(right.nodes)
    roots = np.arange(len(nodes))
    neighbours = np.zeros(len(nodes), np.int64)

    for a, b in DualTraversal(left.tree, right.tree, threshold).linked_nodes():
        np.add.at(left.met, a, right.rows_below[b])
        np.add.at(right.met, b, left.rows_below[a])
        merge_components(roots, left.tree.begin[a], right_offset + right.tree.begin[b])
    for side, offset in zip(sides, (0, right_offset), strict=False):
        points, centres, match_counts = side.by_point()
        np.add.at(neighbours, offset + points, match_counts)
        merge_components(roots, offset + points, offset + centres)

    matched = np.flatnonzero(neighbours)
    return pa.record_batch(
        {
            "node": nodes[matched],
            "neighbours": neighbours[matched],
            "root": nodes[roots[matched]],
        }
    )
