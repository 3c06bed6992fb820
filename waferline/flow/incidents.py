"""Group failed wafers into incidents with a likely common cause, using connected components.

Each wafer is linked to one representative of its group (`leader`) instead of to every other
member. This produces the same components with a linear number of edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions.clock import interval_seconds, time_bin
from waferline.operators.components import connected_components
from waferline.operators.joins import join_aggregates, drop_null_rows, union_by_name
from waferline.operators.results import with_failure_attribution
from waferline.operators.steps import flatten_steps
from waferline.scratch import materialize


def failure_incidents(
    logs: DataFrame, results: DataFrame, max_gap_sec: int = 1800
) -> DataFrame:
    """Cluster failures that are within `max_gap_sec` on the same tool or share a batch and step."""
    failed_steps = materialize(
        with_failure_attribution(flatten_steps(logs, "batch_id"), results)
        .filter("is_blamed")
        .select("wafer_id", "batch_id", "step_name", "equipment_id", "start_time")
        .distinct()
    )
    components = connected_components(
        union_by_name(
            _build_batch_edges(failed_steps),
            _build_tool_edges(failed_steps, max_gap_sec),
        )
    )
    members = (
        failed_steps.select("wafer_id")
        .distinct()
        .join(components, F.col("wafer_id") == F.col("node"), "left")
        .select("wafer_id", F.coalesce("root", "wafer_id").alias("incident_id"))
    )
    non_root_counts = components.groupBy(F.col("root").alias("incident_id")).count()
    return join_aggregates(members, non_root_counts, ["incident_id"]).select(
        "wafer_id", "incident_id", (F.zeroifnull("count") + 1).alias("incident_size")
    )


def _build_batch_edges(failed_steps: DataFrame) -> DataFrame:
    group_keys = ["batch_id", "step_name"]
    representatives = (
        drop_null_rows(failed_steps, *group_keys)
        .groupBy(*group_keys)
        .agg(F.min("wafer_id").alias("leader"))
    )
    return join_aggregates(failed_steps, representatives, group_keys, "inner").select(
        "wafer_id", "leader"
    )


def _build_tool_edges(failed_steps: DataFrame, max_gap_sec: int) -> DataFrame:
    """Link failures per tool and time bin, and bins with failures at most `max_gap_sec` apart."""
    group_keys = ["equipment_id", "period"]
    binned_steps = drop_null_rows(
        failed_steps.withColumn("period", time_bin("start_time", max_gap_sec)),
        *group_keys
    )
    bins = binned_steps.groupBy(*group_keys).agg(
        F.min("wafer_id").alias("leader"),
        F.min("start_time").alias("first"),
        F.max("start_time").alias("last"),
    )
    tool_window = Window.partitionBy("equipment_id").orderBy("period")
    cross_bin_edges = bins.select(
        F.lag("leader").over(tool_window).alias("wafer_id"),
        "leader",
        (F.col("first") - F.lag("last").over(tool_window)).alias("gap"),
    ).filter(F.col("gap") <= interval_seconds(max_gap_sec))
    return union_by_name(
        join_aggregates(binned_steps, bins, group_keys, "inner"), cross_bin_edges
    ).select("wafer_id", "leader")
