"""Step durations, queue times, cycle times and routes, computed from deduplicated wafer logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions.clock import date_of, seconds_between
from waferline.functions.numbers import bucketize
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.operators.quantiles import aggregate_with_quantiles
from waferline.operators.results import wafer_yields, with_wafer_yield
from waferline.operators.steps import (
    deduplicate_logs,
    flatten_steps,
    sort_by_start_time,
)
from waferline.scratch import materialize

# Lower bounds of the queue time buckets, in seconds.
WAIT_BUCKET_EDGES = (0, 30, 120, 600, 3600)


def duration_vs_target(
    logs: DataFrame, process_steps: DataFrame, tolerance_pct: int = 10
) -> DataFrame:
    """Aggregate durations per step and tool, counting runs outside the target's tolerance."""
    step_tool_keys = ["step_id", "equipment_id"]
    targets = process_steps.select("process_step_id", "target_duration_sec")
    runs = materialize(
        drop_null_rows(flatten_steps(deduplicate_logs(logs)), *step_tool_keys)
        .filter(F.col("duration_sec") > 0)
        .join(targets, F.col("step_id") == F.col("process_step_id"), "left")
        .select(*step_tool_keys, "target_duration_sec", "duration_sec")
    )
    scaled_duration = F.col("duration_sec").cast("bigint") * 100
    target = F.col("target_duration_sec").cast("bigint")
    group_keys = [*step_tool_keys, "target_duration_sec"]
    return aggregate_with_quantiles(
        runs,
        group_keys,
        {"p95_sec": ("duration_sec", 0.95)},
        F.count("*").alias("run_count"),
        F.avg("duration_sec").alias("avg_sec"),
        F.sum((scaled_duration > target * (100 + tolerance_pct)).cast("int")).alias(
            "over_count"
        ),
        F.sum((scaled_duration < target * (100 - tolerance_pct)).cast("int")).alias(
            "under_count"
        ),
    ).select(
        *group_keys, "run_count", "avg_sec", "p95_sec", "over_count", "under_count"
    )


def _get_step_transitions(logs: DataFrame) -> DataFrame:
    """Return consecutive step pairs per log with the `wait` between them (null if they overlap)."""

    def has_id_and_valid_interval(step: Column) -> Column:
        return step["step_id"].isNotNull() & (step["start_time"] <= step["end_time"])

    def build_transition(step: Column, index: Column) -> Column:
        previous_step = F.get("flow", index - 1)
        wait_sec = seconds_between(previous_step["end_time"], step["start_time"])
        return F.struct(
            previous_step["step_id"].alias("from_step_id"),
            step["step_id"].alias("to_step_id"),
            step["equipment_id"].alias("equipment_id"),
            F.when(wait_sec >= 0, wait_sec).alias("wait"),
        )

    sorted_steps = sort_by_start_time(
        F.filter("process_flow", has_id_and_valid_interval)
    )
    flows = deduplicate_logs(logs).select("wafer_id", sorted_steps.alias("flow"))
    transitions = flows.select(
        "wafer_id", F.inline(F.transform("flow", build_transition))
    )
    return drop_null_rows(transitions, "from_step_id")


def queue_times(logs: DataFrame) -> DataFrame:
    """Aggregate queue times per step transition and destination tool."""
    group_keys = ["from_step_id", "to_step_id", "equipment_id"]
    return aggregate_with_quantiles(
        materialize(_get_step_transitions(logs).drop("wafer_id")),
        group_keys,
        {"median_wait_sec": ("wait", 0.5)},
        F.count("*").alias("move_count"),
        F.count_if(F.col("wait").isNull()).alias("overlap_count"),
        F.avg("wait").alias("avg_wait_sec"),
        F.max("wait").alias("max_wait_sec"),
    ).select(
        *group_keys,
        "move_count",
        "overlap_count",
        "avg_wait_sec",
        "median_wait_sec",
        "max_wait_sec"
    )


def yield_by_queue_time(logs: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate yield by each wafer's longest wait per transition to help set queue time limits."""
    transition_keys = ["from_step_id", "to_step_id"]
    max_wait_bucket = bucketize(F.max("wait"), WAIT_BUCKET_EDGES).alias("wait_from_sec")
    waits = (
        drop_null_rows(_get_step_transitions(logs), "wait")
        .groupBy("wafer_id", *transition_keys)
        .agg(max_wait_bucket)
    )
    return (
        with_wafer_yield(waits, results)
        .groupBy(*transition_keys, "wait_from_sec")
        .agg(
            F.count("*").alias("wafer_count"),
            F.avg("wafer_yield").alias("avg_yield"),
            F.sqrt(F.var_samp("wafer_yield") / F.count("*")).alias("standard_error"),
        )
    )


def cycle_times(logs: DataFrame) -> DataFrame:
    """Compute throughput, cycle time, processing time and flow factor per finish date."""
    processing_sec = F.aggregate(
        F.col("process_flow.duration_sec"),
        F.lit(0).cast("bigint"),
        lambda total, duration: total + F.greatest(duration, F.lit(0)),
    )
    cycles = deduplicate_logs(
        logs.filter(F.col("start_time") <= F.col("end_time"))
    ).select(
        date_of("end_time").alias("finish_date"),
        seconds_between("start_time", "end_time").alias("cycle"),
        F.zeroifnull(processing_sec).alias("processing"),
    )
    return aggregate_with_quantiles(
        materialize(cycles),
        ["finish_date"],
        {"p90_cycle_sec": ("cycle", 0.9)},
        F.count("*").alias("log_count"),
        F.avg("cycle").alias("avg_cycle_sec"),
        F.avg("processing").alias("avg_processing_sec"),
        F.try_divide(F.sum("cycle"), F.sum("processing")).alias("flow_factor"),
    ).select(
        "finish_date",
        "log_count",
        "avg_cycle_sec",
        "p90_cycle_sec",
        "avg_processing_sec",
        "flow_factor",
    )


def route_variants(
    logs: DataFrame, results: DataFrame, process_steps: DataFrame
) -> DataFrame:
    """Compare each observed step sequence with the standard route."""

    def has_id_and_start_time(step: Column) -> Column:
        return step["step_id"].isNotNull() & step["start_time"].isNotNull()

    observed_route = sort_by_start_time(
        F.filter("process_flow", has_id_and_start_time)
    )["step_id"]
    wafer_routes = (
        deduplicate_logs(logs)
        .select(
            "wafer_id",
            F.coalesce(observed_route, F.array()).cast("array<bigint>").alias("steps"),
        )
        .groupBy("steps", "wafer_id")
        .agg(F.count("*").alias("logs"))
    )
    standard_route = process_steps.agg(
        F.sort_array(F.collect_set("process_step_id"))
    ).scalar()
    steps = F.col("steps")
    return (
        join_aggregates(wafer_routes, wafer_yields(results), ["wafer_id"])
        .groupBy("steps")
        .agg(F.sum("logs").alias("log_count"), F.avg("wafer_yield").alias("avg_yield"))
        .withColumn("standard", standard_route)
        .select(
            F.array_join(steps.cast("array<string>"), ">").alias("route"),
            "log_count",
            (steps == F.col("standard")).alias("is_standard"),
            (F.size(steps) - F.size(F.array_distinct(steps)))
            .cast("bigint")
            .alias("rework_steps"),
            F.size(F.array_except("standard", steps))
            .cast("bigint")
            .alias("skipped_steps"),
            "avg_yield",
        )
    )
