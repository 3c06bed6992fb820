"""Range joins between timestamps and closed time intervals, and interval merging.

Joining on the keys alone would compare every reading of a high-volume wafer with each of its steps
in a single task. To avoid this skew, a time bucket (`slot`) is added to the join key: the time bin
modulo `NUM_TIME_BUCKETS`. A timestamp has one bucket and an interval has one per bin it overlaps,
capped at `NUM_TIME_BUCKETS`. Each matching pair is joined exactly once, and a step with an end time
in the year 9999 still explodes into a bounded number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions.clock import interval_seconds, time_bin
from waferline.operators.partitioning import join_width

BIN_SEC = 600
NUM_TIME_BUCKETS = 4096


def bucket_readings(readings: DataFrame) -> DataFrame:
    """Add `slot`, the bucket of `reading_time`, made non-nullable so joins compute it only once."""
    bucket = F.pmod(time_bin("reading_time", BIN_SEC), NUM_TIME_BUCKETS)
    return readings.withColumn("slot", F.zeroifnull(bucket))


def repartition_by_bucket(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `bucket_readings` and repartition into bounded-size partitions. Triggers a count.

    The shuffle is reused by `join_bucketed` and by any grouping that includes the keys and `slot`.
    """
    return bucket_readings(readings).repartition(join_width(readings), *keys, "slot")


def bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Explode intervals to one row per overlapping `slot`, dropping reversed or open-ended ones."""
    first_bin = time_bin("start_time", BIN_SEC)
    last_bin = F.least(
        time_bin("end_time", BIN_SEC), first_bin + (NUM_TIME_BUCKETS - 1)
    )
    return (
        intervals.filter(F.col("start_time") <= F.col("end_time"))
        .withColumn("slot", F.explode(F.sequence(first_bin, last_bin)))
        .withColumn("slot", F.pmod("slot", NUM_TIME_BUCKETS))
    )


def join_bucketed(
    readings: DataFrame, intervals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join pre-bucketed inputs with the same semantics as `join_intervals`.

    Grouping the result by the keys and `slot` reuses the join's shuffle.
    """
    aliases = {key: f"_interval_{key}" for key in (*keys, "slot")}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    conditions.append(
        F.col("reading_time").between(F.col("start_time"), F.col("end_time"))
    )
    joined_df = readings.join(intervals.withColumnsRenamed(aliases), conditions, how)
    return joined_df.drop(*aliases.values())


def join_intervals(
    readings: DataFrame, intervals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equal keys and `start_time <= reading_time <= end_time`; nulls never match.

    `how` is "inner", "left", "left_semi" or "left_anti", with the readings on the left.
    """
    joined_df = join_bucketed(
        bucket_readings(readings), bucket_intervals(intervals), keys, how
    )
    return joined_df.drop("slot")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column, gap_sec: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_sec` apart (gaps and islands).

    All intervals for a key are sorted in one partition, so callers should pre-aggregate them to one
    per time bin or include a time bin in the key.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        intervals.withColumn(
            "_apart", F.col("start_time") - prev_max_end > interval_seconds(gap_sec)
        )
        .withColumn("_island", F.count_if("_apart").over(running_window))
        .groupBy(*keys, "_island")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *aggregates,
        )
        .drop("_island")
    )
