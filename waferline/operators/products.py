"""Skew handling for many-to-many joins, where a single key can produce most of the output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.repeats import repeat_rows
from waferline.scratch import materialize
from waferline.session import get_shuffle_partitions

TILE_SIZE = 256


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Inner join on `key`, salting skewed keys to distribute their output across tasks.

    Adaptive query execution detects skew by input size, so it misses keys with few input rows but
    a large Cartesian product. These are split into tiles of about `tile_size` rows per side, which
    are joined independently. Both inputs are read twice; materialize them first if expensive.
    """
    tagged_keys = left.select(key, F.lit(1).alias("side")).union(
        right.select(key, F.lit(2))
    )
    row_counts = [F.count_if(F.col("side") == side) for side in (1, 2)]
    tile_counts = tagged_keys.groupBy(key).agg(
        F.ceil(row_counts[0] / tile_size).alias("_rows"),
        F.ceil(row_counts[1] / tile_size).alias("_columns"),
        (row_counts[0].cast("double") * row_counts[1] > tile_size**2).alias("is_large"),
    )
    if tile_counts.filter("is_large").isEmpty():
        return left.join(right, key)

    skewed_keys = materialize(tile_counts.filter("is_large").drop("is_large"))
    tile_key = [key, "_rows", "_columns"]

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), salt_column)
        salted = materialize(df.join(skewed_keys, key).withColumn(salt_column, salt))
        replicated = repeat_rows(salted, F.col(replica_column), "_copy").withColumn(
            replica_column, F.col("_copy")
        )
        return replicated.drop("_copy").repartition(
            get_shuffle_partitions(df.sparkSession), *tile_key
        )

    salted_join = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), tile_key
    )
    regular_join = left.join(skewed_keys, key, "left_anti").join(
        right.join(skewed_keys, key, "left_anti"), key
    )
    return regular_join.unionByName(salted_join.drop("_rows", "_columns"))
