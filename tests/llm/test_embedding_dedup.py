from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from waferline.llm import duckdb_sql, queries
from waferline.llm.cover_tree import (
    CoverTree,
    DualTraversal,
    cosine_to_euclidean,
    normalize_vectors,
)
from waferline.llm.embedding_cells import assign_tiles, split_into_cells
from waferline.llm.embedding_dedup import find_embedding_components
from waferline.schemas import BIGINT, DOUBLE, TEXT, struct
from waferline.sources.tables import create_small_df

EMBEDDINGS = struct(vec_id=BIGINT, embedding=ArrayType(DOUBLE))


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clusters ranging from near-identical to diffuse; one has a third of the vectors."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(dimensions).normal(size=(30, dimensions))
    cluster_ids = np.where(rng.random(count) < 1 / 3, 0, rng.integers(30, size=count))
    noise_scale = np.array([0.05, 1e-9, 0.2, 0.35, 1.0])[cluster_ids % 5, None]
    return centroids[cluster_ids] + noise_scale * rng.normal(size=(count, dimensions))


def reference_adjacency_matrix(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / norms >= threshold


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = CoverTree.build(make_clustered_vectors(0, 800, 5))
    for node in np.flatnonzero(~tree.is_leaf):
        members = tree.points[tree.begin[node] : tree.end[node]]
        assert (
            np.linalg.norm(members - members[0], axis=1).max()
            <= tree.radius[node] + 1e-12
        )
        children = tree.first_child[node] + np.arange(tree.child_count[node])
        assert [*tree.begin[children], tree.end[node]] == [
            tree.begin[node],
            *tree.end[children],
        ]
        assert (
            tree.radius[children].max()
            <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2 + 1e-7
        )


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (8, 0.9), (64, 0.9), (5, -0.2)]
)
def test_traversal_reports_each_similar_pair_once(dimensions, threshold):
    a = make_clustered_vectors(1, 700, dimensions)
    b = make_clustered_vectors(2, 500, dimensions)
    left = CoverTree.build(a)
    right = CoverTree.from_bytes(CoverTree.build(b).to_bytes())
    pair_counts = np.zeros((len(a), len(b)), int)
    for left_nodes, right_nodes in DualTraversal(left, right, threshold).linked_nodes():
        for i, j in zip(left_nodes, right_nodes, strict=True):
            pair_counts[left.begin[i] : left.end[i], right.begin[j] : right.end[j]] += 1
    assert (
        pair_counts
        == reference_adjacency_matrix(a[left.order], b[right.order], threshold)
    ).all()


def test_covering_radii_prune_most_pairs_in_low_dimensions():
    tree = CoverTree.build(np.random.default_rng(0).normal(size=(20_000, 3)))
    traversal = DualTraversal(tree, tree, 0.9999)
    assert sum(len(left_nodes) for left_nodes, _ in traversal.linked_nodes()) > 10_000
    assert traversal.distances_computed < 20_000**2 / 10


def test_cell_size_is_bounded_and_distant_pairs_are_pruned(spark):
    vectors = normalize_vectors(
        np.random.default_rng(0).normal(size=(3000, 3))
    ).tolist()
    schema = struct(node=BIGINT, copies=BIGINT, vector=ArrayType(DOUBLE))
    df = create_small_df(
        spark, [(i, 1, vector) for i, vector in enumerate(vectors)], schema
    )
    points, pairs = split_into_cells(df, cosine_to_euclidean(0.999), max_cell=120)
    cell_sizes = Counter(collect_rows(points.select("cell")))
    assert cell_sizes.total() == 3000 and max(cell_sizes.values()) <= 120
    assert pairs.count() < 0.3 * len(cell_sizes) ** 2 / 2


def test_tile_size_is_bounded_and_each_pair_is_assigned_once(spark):
    names = [f"8/{i}" for i in range(120)]
    pairs = list(combinations_with_replacement(names, 2))
    cells = create_small_df(
        spark, [(name, 10) for name in names], struct(cell=TEXT, n_bytes=BIGINT)
    )
    tiles = assign_tiles(
        cells, create_small_df(spark, pairs, struct(left=TEXT, right=TEXT)), 100
    )
    cells_by_tile, assignments = defaultdict(set), []
    for tile, cell, partners in collect_rows(tiles.select("tile", "cell", "partners")):
        cells_by_tile[tile].add(cell)
        assignments += [(tile, cell, partner) for partner in partners]
    assert sorted(assignment[1:] for assignment in assignments) == sorted(pairs)
    assert all(partner in cells_by_tile[tile] for tile, _, partner in assignments)
    assert max(map(len, cells_by_tile.values())) <= 20
    assert sum(map(len, cells_by_tile.values())) < len(pairs) / 2


def test_components_across_cells_match_brute_force(spark):
    vectors = make_clustered_vectors(3, 1200, 24)
    vectors = np.vstack([vectors, vectors[:50], np.repeat(vectors[60:61], 300, axis=0)])
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    adjacency = reference_adjacency_matrix(vectors, vectors, 0.9)
    components = corpus.reference_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components, strict=True)
    df = create_small_df(spark, zip(ids, vectors.tolist(), strict=True), EMBEDDINGS)
    result = find_embedding_components(df, max_cell=200)
    assert_rows_equal(result, [(*row, row[0] == row[2]) for row in expected])


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    cases = [
        *[(100 + i, vector, 0, 100 + i) for i, vector in enumerate(invalid_vectors)],
        (1, [1.0, 0.0, 0.0, 0.0], 1, 1),
        (2, [9.0, 3.0, 3.0, 1.0], 1, 1),
        (3, [9.0, -3.0, -3.0, -1.00001], 0, 3),
        (4, [1.0, 0.0, 0.0], 0, 4),
        (6, [1e300, 1e300], 3, 5),
        (5, [1e-300, 1e-300], 3, 5),
        (5, [1e-300, 1e-300], 3, 5),
        (None, [2.0, 2.0], 3, 5),
        (None, [-2.0, 2.0], 0, None),
    ]
    df = create_small_df(spark, [case[:2] for case in cases], EMBEDDINGS)
    expected = [
        (vec_id, degree, component, vec_id == component)
        for vec_id, _, degree, component in cases
    ]
    assert_rows_equal(
        find_embedding_components(corpus.with_conflicting_columns(df), max_cell=3),
        expected,
    )


def test_sample_embedding_components_match_sql(spark, sample_dir):
    result = queries.embedding_components(spark, sample_dir)
    sql = duckdb_sql.EMBEDDING_COMPONENTS
    corpus.assert_matches_corpus_sql(result, sample_dir, "embeddings", sql)


def test_empty_table(spark):
    assert find_embedding_components(create_small_df(spark, [], EMBEDDINGS)).isEmpty()
