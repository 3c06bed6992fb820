"""Replicate rows according to a count column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.session import get_shuffle_partitions

CHUNK_ROWS = 65_536


def repeat_rows(
    df: DataFrame, count: Column, index_column: str, run_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row `count` times, adding a zero-based copy number as `index_column`.

    The first `run_rows` copies of a row are generated in its current partition. The rest are
    repartitioned in chunks of that size, so a row with a very large count does not create a
    straggler task. `df` is read twice; materialize it first if it is expensive to compute.
    """
    with_counts = df.withColumn("_times", count.cast("bigint"))
    last_index = F.col("_times") - 1
    chunk_size = F.lit(run_rows).cast("bigint")
    first_chunks = with_counts.filter(last_index >= 0).withColumn(
        "_from", F.lit(0).cast("bigint")
    )
    remaining_chunks = (
        with_counts.filter(last_index >= chunk_size)
        .withColumn("_from", F.explode(F.sequence(chunk_size, last_index, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    indices = F.sequence(
        F.col("_from"), F.least(F.col("_from") + chunk_size - 1, last_index)
    )
    repeated = first_chunks.union(remaining_chunks).withColumn(
        index_column, F.explode(indices)
    )
    return repeated.drop("_times", "_from")
