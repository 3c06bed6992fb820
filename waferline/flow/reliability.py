"""Tool reliability metrics: failure rates, time between failures and the effect of idle time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.clock import SECONDS_PER_HOUR, seconds_between, time_bin
from waferline.functions.numbers import bucketize
from waferline.operators.quantiles import aggregate_with_quantiles
from waferline.operators.results import passes_with_failure_attribution
from waferline.operators.running import with_running_columns
from waferline.scratch import materialize

# Lower bounds of the idle time buckets, in seconds.
IDLE_BUCKET_EDGES = (0, 60, 600, 3600, 14_400)


def tool_reliability(logs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each tool's attributed failure rate and its mean and median time between failures."""
    runs = materialize(passes_with_failure_attribution(logs, results))
    start = F.col("start_time")
    failures = with_running_columns(
        runs.filter("is_blamed").select("equipment_id", start).distinct(),
        ["equipment_id"],
        ["start_time"],
        time_bin(start, SECONDS_PER_HOUR),
        previous={"before": start},
    )
    gap_stats = aggregate_with_quantiles(
        materialize(
            failures.withColumn(
                "hours", seconds_between("before", start) / SECONDS_PER_HOUR
            )
        ),
        ["equipment_id"],
        {"median_hours_between": ("hours", 0.5)},
        F.avg("hours").alias("mean_hours_between"),
    )
    counts = runs.groupBy("equipment_id").agg(
        F.count("*").alias("pass_count"),
        F.count_if("is_blamed").alias("blamed_count"),
        F.avg(F.col("is_blamed").cast("int")).alias("blamed_share"),
    )
    return counts.join(gap_stats, "equipment_id", "left")


def idle_effect(logs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each tool's attributed failure rate, bucketed by the idle time before each pass.

    A chamber cools while idle, so the first wafer afterwards may be more likely to fail.
    The idle time before a tool's first pass is unknown, so its bucket is null.
    """
    failure_flag = F.col("is_blamed").cast("int")
    is_start = F.col("side") == "start_time"
    event_counts = materialize(
        passes_with_failure_attribution(logs, results)
        .unpivot(
            ["equipment_id", "is_blamed"], ["start_time", "end_time"], "side", "time"
        )
        .groupBy("equipment_id", "time")
        .agg(
            F.count_if(is_start).alias("started"),
            F.sum(F.when(is_start, failure_flag)).alias("blamed"),
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
        )
    )
    timeline = with_running_columns(
        event_counts,
        ["equipment_id"],
        ["time"],
        time_bin("time", SECONDS_PER_HOUR),
        totals={"load": F.col("change")},
        previous={"before": F.col("time")},
    )
    was_idle = F.col("load") == F.col("change")
    idle_sec = F.when(was_idle, seconds_between("before", "time")).otherwise(0)
    return (
        timeline.filter(F.col("started") > 0)
        .groupBy(
            "equipment_id",
            bucketize(idle_sec, IDLE_BUCKET_EDGES).alias("idle_from_sec"),
        )
        .agg(
            F.sum("started").alias("pass_count"), F.sum("blamed").alias("blamed_count")
        )
        .withColumn("blamed_share", F.col("blamed_count") / F.col("pass_count"))
    )
