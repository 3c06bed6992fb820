"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Adjacent points on a Z-order curve give each query point an initial search radius. All points start
in a single root cell. Each iteration subdivides the cells still within range of a query point and
computes the point count and bounding box of each child cell. The nearest cells that together hold
enough points tighten the radius, and cells beyond it are pruned. An outlier therefore searches only
the near side of a dense cluster. The Z-order curve affects performance, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions.numbers import EPSILON, is_finite
from waferline.operators.joins import join_aggregates
from waferline.scratch import IterationCheckpointer

GRID_SIDE = 3
# Cells with at most this many points are split into single-point cells.
FEW_POINTS = 8
_CURVE_BITS = 60


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], is_query: Column, k: int
) -> DataFrame:
    """Return each query point's k nearest neighbours as `neighbour_rank`, `neighbour_id`, `distance`.

    A point is never its own neighbour. `key` must be unique. `points` is read several times;
    materialize it first if it is expensive to compute.
    """
    vectors = points.withColumn("spot", F.array(*axes))
    query_points = vectors.filter(is_query).select(key, "spot")
    # Points with identical coordinates are interchangeable, so k + 1 of them suffice for any query.
    duplicate_rank = (
        F.row_number().over(Window.partitionBy("spot").orderBy(key)).alias("twin_no")
    )
    candidates = vectors.select(
        F.col(key).alias("neighbour_id"), "spot", duplicate_rank
    )
    candidates = candidates.filter(F.col("twin_no") <= k + 1)

    radii = _initial_radii(candidates, _z_order_index(points, axes), k + 1)
    query_radii = radii.join(query_points.select("spot"), "spot", "left_semi")
    nearest = _keep_nearest(
        _search_neighbours(query_radii, candidates, range(len(axes)), k + 1),
        "spot",
        k + 1,
    )
    pairs = join_aggregates(query_points, nearest, ["spot"], "inner").filter(
        F.col(key) != F.col("neighbour_id")
    )
    return _keep_nearest(pairs, key, k).select(
        key, "neighbour_rank", "neighbour_id", "distance"
    )


def _z_order_index(points: DataFrame, axes: Sequence[str]) -> Column:
    """Interleave the coordinate bits, applying arctan scaling so outliers do not reduce resolution."""
    bits = _CURVE_BITS // len(axes)
    quantized = []
    for axis, quartiles in enumerate(
        points.approxQuantile(list(axes), [0.25, 0.5, 0.75], 0.01)
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        angle = F.atan((F.col("spot")[axis] - median) / (q3 - q1 or 1.0))
        quantized.append(F.floor((angle / math.pi + 0.5) * (2**bits - 1)))
    return F.aggregate(
        F.array(*quantized),
        F.lit(0).cast("bigint"),
        lambda acc, cell: acc * 2 + _spread_bits(cell, axes),
    )


def _spread_bits(cell: Column, axes: Sequence[str]) -> Column:
    """Spread bits for interleaving by parsing the binary digits in base 2 ** dimensions."""
    return F.conv(F.bin(cell), 2 ** len(axes), 10).cast("bigint")


def _initial_radii(candidates: DataFrame, position: Column, wanted: int) -> DataFrame:
    """Return a radius covering `wanted` candidates per location, or null if its window has too few."""

    def distance_to(other: Column) -> Column:
        squared_diffs = F.zip_with("spot", other, lambda a, b: (a - b) ** 2)
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy("position")
        .rowsBetween(-2 * wanted, 2 * wanted)
    )
    radius = F.get(F.sort_array(F.transform("beside", distance_to)), wanted - 1)
    return (
        candidates.withColumn("position", position)
        .repartitionByRange("position", "spot")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("beside", F.collect_list("spot").over(z_order_window))
        .filter(F.col("twin_no") == 1)
        .select("spot", (radius * (1 + EPSILON)).alias("radius"))
    )


def _search_neighbours(
    query_radii: DataFrame, candidates: DataFrame, axes: range, wanted: int
) -> DataFrame:
    """Return the `wanted` nearest candidates for each query location, including ties."""
    point_state = IterationCheckpointer()
    cell_state = IterationCheckpointer()
    search_state = IterationCheckpointer()
    root = F.lit(0).cast("bigint")
    cell_points = point_state.store(
        candidates.withColumns({"parent": root, "cell": root})
    )
    cells = cell_state.store(_cell_bounds(cell_points, axes))
    frontier = search_state.store(query_radii.withColumn("cell", root))
    while True:
        cell_points = point_state.store(
            _subdivide_cells(
                cell_points, cells.join(frontier, "cell", "left_semi"), axes
            )
        )
        cells = cell_state.store(_cell_bounds(cell_points, axes))
        frontier = search_state.store(
            _prune(_with_child_cells(frontier, cells, axes), wanted)
        )
        if frontier.filter("size > 1").isEmpty():
            return frontier.select("spot", "neighbour_id", "distance")


def _cell_bounds(cell_points: DataFrame, axes: range) -> DataFrame:
    coordinates = [F.col("spot")[axis] for axis in axes]
    return cell_points.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
        F.min("neighbour_id").alias("neighbour_id"),
    )


def _subdivide_cells(
    cell_points: DataFrame, cells: DataFrame, axes: range
) -> DataFrame:
    """Assign the points in `cells` to child cells on a uniform grid over each bounding box."""
    point = F.col("spot")
    low = F.col("low")
    high = F.col("high")
    extent = F.array_max(F.array(*[high[axis] - low[axis] for axis in axes]))
    grid_indices = [
        F.floor((point[axis] - low[axis]) / extent * GRID_SIDE) for axis in axes
    ]
    grid_cell_id = F.xxhash64(
        "cell", *[F.least(index, F.lit(GRID_SIDE - 1)) for index in grid_indices]
    )
    split_into_points = (
        (F.col("size") <= FEW_POINTS) | (extent == 0) | ~is_finite(extent)
    )
    child_id = F.when(split_into_points, F.monotonically_increasing_id()).otherwise(
        grid_cell_id
    )
    return cell_points.join(cells.select("cell", "size", "low", "high"), "cell").select(
        "neighbour_id", "spot", F.col("cell").alias("parent"), child_id.alias("cell")
    )


def _with_child_cells(frontier: DataFrame, cells: DataFrame, axes: range) -> DataFrame:
    """Expand the frontier to child cells, with their min and max distance from the query location."""
    min_dist_sq = max_dist_sq = F.lit(0.0)
    for axis in axes:
        coordinate, low, high = (F.col(name)[axis] for name in ("spot", "low", "high"))
        min_dist_sq += F.greatest(low - coordinate, coordinate - high, F.lit(0.0)) ** 2
        max_dist_sq += F.greatest(coordinate - low, high - coordinate) ** 2
    distances = {"distance": F.sqrt(min_dist_sq), "furthest": F.sqrt(max_dist_sq)}
    children = frontier.selectExpr("spot", "radius", "cell AS parent").join(
        cells, "parent"
    )
    return children.withColumns(distances).drop("parent", "low", "high")


def _prune(cells: DataFrame, wanted: int) -> DataFrame:
    """Drop cells entirely outside the smallest radius known to contain `wanted` points."""
    query_window = Window.partitionBy("spot")
    cumulative_count = F.sum("size").over(query_window.orderBy("furthest"))
    return (
        cells.withColumn(
            "enough", F.when(cumulative_count >= wanted, F.col("furthest"))
        )
        .withColumn("radius", F.least("radius", F.min("enough").over(query_window)))
        .filter(F.col("radius").isNull() | (F.col("distance") <= F.col("radius")))
    )


def _keep_nearest(pairs: DataFrame, partition_key: str, k: int) -> DataFrame:
    distance_window = Window.partitionBy(partition_key).orderBy(
        "distance", "neighbour_id"
    )
    ranked = pairs.withColumn("neighbour_rank", F.row_number().over(distance_window))
    return ranked.filter(F.col("neighbour_rank") <= k)
