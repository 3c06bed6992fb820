"""The upper levels of the embedding index, which Spark builds and traverses as DataFrames.

A cell is a node with a centre and a covering radius. An oversized cell is split around pivots
sampled from it. These levels split by vector count, since halving the radius could give a node an
unbounded number of children. After each split, the candidate cell pairs are replaced by the pairs
of their children that cannot be pruned by covering radius.
"""

from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions.numbers import integer_divide
from waferline.llm.cover_tree import DISTANCE_TOLERANCE, normalize_vectors
from waferline.operators.joins import union_by_name
from waferline.operators.running import with_running_columns
from waferline.schemas import DOUBLE, struct
from waferline.scratch import materialize

MAX_FANOUT = 64
BAND_BYTES = 32 << 20
TILES_PER_CORE = 2
# Cosine similarities that differ by less than this are treated as ties.
TIE_TOLERANCE = 1e-12
POINT_COLUMNS = ["cell", "node", "copies", "vector"]


def vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def split_into_cells(
    vectors: DataFrame, max_distance: float, max_cell: int
) -> tuple[DataFrame, DataFrame]:
    """Partition (node, copies, vector) rows into cells of at most `max_cell` rows.

    Returns the rows with their `cell`, and the unique candidate cell pairs (`left`, `right`) that
    may contain two unit vectors within `max_distance`. Vectors of different dimensions are never
    paired.
    """
    points = vectors.withColumn("cell", F.size("vector").cast("string")).select(
        *POINT_COLUMNS
    )
    root_cells = points.groupBy("cell").agg(F.count("*").alias("size"))
    root_bounds = {"centre": F.lit(None).cast("array<double>"), "radius": F.lit(2.0)}
    cells = materialize(root_cells.withColumns(root_bounds))
    pairs = cells.select(F.col("cell").alias("left"), F.col("cell").alias("right"))

    leaf_points = []
    for depth in count():
        oversized_cells = cells.filter(F.col("size") > max_cell).select("cell", "size")
        if oversized_cells.isEmpty():
            break
        leaf_points.append(points.join(oversized_cells, "cell", "left_anti"))
        points, child_cells = _split_oversized_cells(
            points, oversized_cells, max_cell, depth
        )
        leaf_cells = cells.filter(F.col("size") <= max_cell).withColumn(
            "parent", F.col("cell")
        )
        cells = materialize(union_by_name(child_cells, leaf_cells))
        pairs = materialize(_child_pairs(pairs, cells, max_distance))
    return union_by_name(*leaf_points, points), pairs


def assign_tiles(
    cells: DataFrame, pairs: DataFrame, band_bytes: int = BAND_BYTES
) -> DataFrame:
    """Replicate `cells`, sized by `n_bytes`, so that each of `pairs` is co-located in one `tile`.

    Adjacent cells are grouped into bands of at most `band_bytes` plus one cell, and the pairs
    between two bands form a tile. A cell is therefore shuffled once per band, regardless of how
    many cells it is paired with there. Its `partners` column lists the right cells of the tile's
    pairs in which it is the left cell.
    """
    target_tiles = TILES_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism
    total_bytes = cells.agg(F.sum("n_bytes")).first()[0] or 0
    band_size = min(band_bytes, total_bytes // isqrt(2 * target_tiles) + 1)
    cell_sizes = cells.select(
        F.substring_index("cell", "/", 1).alias("top"), "cell", "n_bytes"
    )
    running_totals = with_running_columns(
        cell_sizes, ["top"], ["cell"], totals={"through": F.col("n_bytes")}
    )
    bands = running_totals.select(
        "cell", F.struct("top", integer_divide("through", band_size).alias("number"))
    )

    left_bands, right_bands = [
        bands.toDF(side, f"{side}_band") for side in ("left", "right")
    ]
    tile = F.sort_array(F.array("left_band", "right_band")).cast("string").alias("tile")
    partner = F.when(F.col("cell") == F.col("left"), F.col("right"))
    assignments = materialize(
        pairs.join(left_bands, "left")
        .join(right_bands, "right")
        .withColumn("cell", F.explode(F.array("left", "right")))
        .groupBy(tile, "cell")
        .agg(F.collect_set(partner).alias("partners"))
    )
    # This stage is compute-heavy for its data size, so derive the partition count from the tiles.
    num_partitions = max(1, 2 * assignments.select("tile").distinct().count())
    return assignments.join(cells, "cell").repartition(num_partitions, "tile")


def _split_oversized_cells(
    points: DataFrame, oversized_cells: DataFrame, max_cell: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign points in oversized cells to their nearest pivots; return them and the new cells."""
    fanout = F.least(F.ceil(2 * F.col("size") / max_cell), F.lit(MAX_FANOUT))
    num_chunks = F.ceil(F.col("size") / max_cell)
    members = points.join(oversized_cells, "cell").withColumn(
        "lot", F.xxhash64("vector", F.lit(depth))
    )
    pivots = materialize(
        members.groupBy("cell", "size", F.pmod("lot", fanout).alias("slot"))
        .agg(F.min_by("vector", "lot").alias("vector"))
        .select(
            F.col("cell").alias("parent"),
            F.concat_ws("/", "cell", "slot").alias("cell"),
            _normalize(F.col("vector")).alias("centre"),
            num_chunks.alias("chunks"),
        )
    )

    # Process each oversized cell in chunks, replicating its small set of pivots to every chunk.
    chunked_members = members.select(
        F.col("cell").alias("parent"),
        F.pmod("lot", num_chunks).alias("chunk"),
        "lot",
        *POINT_COLUMNS[1:],
    )
    replicated_pivots = pivots.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    reassigned = materialize(
        chunked_members.groupBy("parent", "chunk")
        .cogroup(replicated_pivots.groupBy("parent", "chunk"))
        .applyInArrow(
            _assign_to_pivots, struct(*points.schema, distance=DOUBLE).toNullable()
        )
    )
    cell_stats = reassigned.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    return reassigned.select(*POINT_COLUMNS), cell_stats.join(
        pivots.drop("chunks"), "cell"
    )


def _assign_to_pivots(members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Assign each point to its nearest pivot.

    Ties are broken by the hash in `lot`, so that nearly identical vectors can still be split.
    """
    nearest = np.zeros(0, np.int64)
    distances = np.zeros(0)
    if len(members):
        points = normalize_vectors(vectors_to_matrix(members["vector"]))
        centres = vectors_to_matrix(pivots["centre"])
        similarities = points @ centres.T
        cumulative_ties = np.cumsum(
            similarities >= similarities.max(axis=1, keepdims=True) - TIE_TOLERANCE,
            axis=1,
        )
        tie_breakers = members["lot"].to_numpy() % cumulative_ties[:, -1]
        nearest = (cumulative_ties > tie_breakers[:, None]).argmax(axis=1)
        distances = np.linalg.norm(points - centres[nearest], axis=1)
    passthrough = {name: members[name] for name in POINT_COLUMNS[1:]}
    return pa.table(
        {"cell": pivots["cell"].take(nearest), **passthrough, "distance": distances}
    )


def _child_pairs(pairs: DataFrame, cells: DataFrame, max_distance: float) -> DataFrame:
    def select_children(parent_alias: str, child_alias: str) -> DataFrame:
        child = F.struct("cell", "centre", "radius")
        return cells.select(
            F.col("parent").alias(parent_alias), child.alias(child_alias)
        )

    a, b = F.col("a"), F.col("b")
    centre_distance = _l2_norm(F.zip_with(a["centre"], b["centre"], lambda x, y: x - y))
    # Orient pairs by hash so that each cell is on the right in roughly the same number of pairs.
    swap = F.xxhash64(a["cell"], b["cell"]) < 0
    return (
        pairs.join(select_children("left", "a"), "left")
        .join(select_children("right", "b"), "right")
        .filter((F.col("left") != F.col("right")) | (a["cell"] <= b["cell"]))
        .filter(
            (a["cell"] == b["cell"])
            | (
                centre_distance - a["radius"] - b["radius"]
                <= max_distance + DISTANCE_TOLERANCE
            )
        )
        .select(
            F.when(swap, b["cell"]).otherwise(a["cell"]).alias("left"),
            F.when(swap, a["cell"]).otherwise(b["cell"]).alias("right"),
        )
    )


def _l2_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return F.zip_with(
            values, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return divide(scaled, _l2_norm(scaled))
