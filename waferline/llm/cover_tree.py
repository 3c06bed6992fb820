"""Cover trees of unit vectors, with dual-tree search for all pairs above a cosine threshold.

Each node bounds its points with a ball centred on the first point. Its children cover the same
points with balls of half the level's radius, and the first child keeps the parent's centre. By the
triangle inequality, two nodes have no matching pairs if their centres are further apart than their
radii plus the distance threshold, and all their pairs match if they are close enough.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from io import BytesIO
from itertools import product
from typing import NamedTuple

import numpy as np

from waferline.llm.tasks import concat_ranges

# Distances derived from dot products are accurate to about 1e-7, so bounds need a tolerance.
DISTANCE_TOLERANCE = 1e-6
ROW_BATCH_SIZE = 256

NodePairs = Iterator[tuple[np.ndarray, np.ndarray]]


def cosine_to_euclidean(similarity: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * similarity)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _scaled(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to keep its squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@dataclass
class CoverTree:
    """A cover tree rooted at node 0. Nodes span points [`begin`, `end`); a leaf is its own child.

    `vectors` are stored in tree order, and `order` holds each vector's original input index.
    """

    vectors: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def __post_init__(self) -> None:
        self.points = normalize_vectors(self.vectors)
        self.is_leaf = self.end - self.begin == 1

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CoverTree":
        """Index one or more finite, non-zero vectors."""
        points = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        spans, nodes = [(0, len(vectors))], []
        while len(nodes) < len(spans):
            begin, end = spans[len(nodes)]
            if end - begin == 1:
                nodes.append((0.0, len(nodes), 1))
                continue
            node_points = points[order[begin:end]]
            radius = np.linalg.norm(node_points - node_points[0], axis=1).max()
            centres = _assign_next_level_centres(node_points, radius)
            order[begin:end] = order[begin:end][np.argsort(centres, kind="stable")]
            ends = (begin + np.cumsum(np.unique_counts(centres).counts)).tolist()
            nodes.append((radius, len(spans), len(ends)))
            spans += zip([begin, *ends], ends, strict=False)
        columns = [*zip(*spans, strict=True), *zip(*nodes, strict=True)]
        return cls(vectors[order], order, *map(np.array, columns))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        stream = BytesIO(data)
        return cls(*[np.load(stream) for _ in fields(cls)])

    def to_bytes(self) -> bytes:
        stream = BytesIO()
        for field in fields(self):
            np.save(stream, getattr(self, field.name))
        return stream.getvalue()

    def children(
        self, nodes: np.ndarray, leaves: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf or non-leaf children, along with their parents' indices in `nodes`."""
        children, parents = concat_ranges(
            self.first_child[nodes], self.child_count[nodes]
        )
        mask = self.is_leaf[children] == leaves
        return children[mask], parents[mask]

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.begin[nodes]]


def _assign_next_level_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre, halving the radius until there is more than one centre."""
    level_radius = 2.0
    while level_radius > DISTANCE_TOLERANCE:
        level_radius /= 2
        if (
            level_radius < radius
            and (centres := _greedy_net(points, level_radius)).any()
        ):
            return centres
    return np.arange(len(points))


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign points to centres greedily, in order. Each uncovered point becomes a new centre."""
    centres = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(centres < 0)):
        candidates = uncovered[:ROW_BATCH_SIZE]
        coverage = points[candidates] @ points[uncovered].T >= 1 - radius**2 / 2
        for candidate, covered in zip(candidates.tolist(), coverage, strict=True):
            if centres[candidate] < 0:
                neighbours = uncovered[covered]
                centres[neighbours[centres[neighbours] < 0]] = centres[candidate] = (
                    candidate
                )
    return centres


class _Block(NamedTuple):
    """Left and right nodes to compare. `is_open[i, column_parents[j]]` marks candidate pairs."""

    rows: np.ndarray
    columns: np.ndarray
    is_open: np.ndarray
    column_parents: np.ndarray


class DualTraversal:
    """Dual-tree traversal that compares the children of unresolved node pairs in blocks.

    Leaf pairs are prefiltered in single precision. Pairs within rounding error of the threshold
    are recomputed in double precision, with results that are independent of batching.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float) -> None:
        self._left = left
        self._right = right
        self._threshold = threshold
        self._reach = cosine_to_euclidean(threshold)
        self._rounding = (left.vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self.distances_computed = 0

    def linked_nodes(self) -> NodePairs:
        """Yield node pairs whose points all match, covering each matching point pair exactly once."""
        root = np.zeros(1, np.int64)
        return self._descend(root, root, np.ones((1, 1), bool))

    def _descend(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, unresolved: np.ndarray
    ) -> NodePairs:
        for left_leaves, right_leaves in product((True, False), repeat=2):
            both_leaves = left_leaves and right_leaves
            compare = self._link_points if both_leaves else self._bound_nodes
            dtype = np.float32 if both_leaves else np.float64
            children, parents = self._left.children(left_nodes, left_leaves)
            columns, column_parents = self._right.children(right_nodes, right_leaves)
            centres = self._right.centres(columns).astype(dtype)
            for start in range(0, len(children), ROW_BATCH_SIZE):
                rows = children[start : start + ROW_BATCH_SIZE]
                is_open = unresolved[parents[start : start + ROW_BATCH_SIZE]]
                column_mask = is_open.any(axis=0)[column_parents]
                if column_mask.any():
                    column_mask = slice(None) if column_mask.all() else column_mask
                    cosines = (
                        self._left.centres(rows).astype(dtype) @ centres[column_mask].T
                    )
                    self.distances_computed += cosines.size
                    block = _Block(
                        rows, columns[column_mask], is_open, column_parents[column_mask]
                    )
                    yield from compare(cosines, block)

    def _bound_nodes(self, cosines: np.ndarray, block: _Block) -> NodePairs:
        rows, columns, is_open, column_parents = block
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        radii = self._left.radius[rows, None] + self._right.radius[columns]
        may_match = is_open[:, column_parents] & (
            distances - radii <= self._reach + DISTANCE_TOLERANCE
        )
        all_match = may_match & (distances + radii <= self._reach - DISTANCE_TOLERANCE)
        if all_match.any():
            i, j = _nonzero_indices(all_match)
            yield rows[i], columns[j]
        unresolved = may_match & ~all_match
        i = unresolved.any(axis=1)
        j = unresolved.any(axis=0)
        if i.any():
            yield from self._descend(rows[i], columns[j], unresolved[i][:, j])

    def _link_points(self, cosines: np.ndarray, block: _Block) -> NodePairs:
        rows, columns, is_open, column_parents = block
        i, j = _nonzero_indices(cosines >= self._threshold - self._rounding)
        if len(i):
            is_match = is_open[i, column_parents[j]]
            borderline = np.flatnonzero(
                cosines[i, j] < self._threshold + self._rounding
            )
            recomputed = self._plain_cosines(
                rows[i[borderline]], columns[j[borderline]]
            )
            is_match[borderline] &= recomputed >= self._threshold
            yield rows[i[is_match]], columns[j[is_match]]

    def _plain_cosines(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> np.ndarray:
        a = _scaled(self._left.vectors[self._left.begin[left_nodes]])
        b = _scaled(self._right.vectors[self._right.begin[right_nodes]])
        return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(matrix), matrix.shape[1])
