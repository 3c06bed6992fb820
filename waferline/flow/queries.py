"""Line-flow reports over a directory of historical tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.flow import exposure, incidents, load, reliability, timing
from waferline.sources.tables import table, tables


def step_duration_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's step durations with the target durations."""
    return timing.duration_vs_target(
        *tables(spark, data_dir, "wafer_logs", "dim_process_steps")
    )


def step_queue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queue times per step transition and destination tool to locate bottlenecks."""
    return timing.queue_times(table(spark, data_dir, "wafer_logs"))


def queue_time_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yield by queue time between consecutive steps."""
    return timing.yield_by_queue_time(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def wafer_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily throughput, cycle time and processing time."""
    return timing.cycle_times(table(spark, data_dir, "wafer_logs"))


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed wafer routes with their rework, skipped steps and yield."""
    inputs = tables(spark, data_dir, "wafer_logs", "yield_results", "dim_process_steps")
    return timing.route_variants(*inputs)


def tool_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy time and peak concurrency per tool and calendar day."""
    return load.tool_utilization(table(spark, data_dir, "wafer_logs"))


def tool_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's attributed failure rate and time between failures."""
    return reliability.tool_reliability(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def first_wafer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's attributed failure rate by preceding idle time."""
    return reliability.idle_effect(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def hourly_work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wafers started, finished and in progress per hour."""
    return load.work_in_progress(table(spark, data_dir, "wafer_logs"))


def wafers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wafers that entered a tool soon after a pressure spike, to be held for inspection."""
    return exposure.wafers_at_risk(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def contamination_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wafers an etch fault may have contaminated within three handovers on shared tools."""
    return exposure.contamination_spread(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed wafers into incidents by tool and time proximity, or by batch and step."""
    return incidents.failure_incidents(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )
