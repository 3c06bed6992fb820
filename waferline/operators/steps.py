"""Flatten nested wafer logs into process steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import drop_null_rows
from waferline.schemas import INT, TEXT, TIME, struct

# A pass is a single run of a wafer on a tool, regardless of how often or on which days it was logged.
PASS_SCHEMA = struct(
    wafer_id=TEXT, step_id=INT, equipment_id=TEXT, start_time=TIME, end_time=TIME
)
PASS_KEY = PASS_SCHEMA.names


def explode_flow(logs: DataFrame) -> DataFrame:
    """Explode `process_flow` into one `step` struct per row, with a one-based `flow_position`."""
    exploded = logs.select(
        "*", F.posexplode("process_flow").alias("flow_position", "step")
    )
    return exploded.withColumn("flow_position", F.col("flow_position") + 1).drop(
        "process_flow"
    )


def flatten_steps(logs: DataFrame, *log_columns: str) -> DataFrame:
    """Return one row per step, with `wafer_id`, the given log columns and the six step fields."""
    return logs.select("wafer_id", *log_columns, F.inline("process_flow"))


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Remove duplicate logs, including those redelivered on a later day."""
    return logs.drop("dt").distinct()


def extract_valid_steps(logs: DataFrame, *log_columns: str) -> DataFrame:
    """Return the steps with no nulls in the pass key and `start_time <= end_time`."""
    steps = drop_null_rows(flatten_steps(logs, *log_columns), *PASS_KEY)
    return steps.filter(F.col("start_time") <= F.col("end_time"))


def passes(logs: DataFrame) -> DataFrame:
    """Return one row per distinct pass."""
    return extract_valid_steps(logs).select(*PASS_KEY).distinct()


def sort_by_start_time(flow: Column) -> Column:
    """Sort a process flow by `start_time`, preserving the original order of ties."""
    sortable_steps = F.transform(
        flow,
        lambda step, index: F.struct(
            step["start_time"], index.alias("index"), step.alias("step")
        ),
    )
    return F.sort_array(sortable_steps)["step"]
