"""Sensor analysis queries over a directory of history tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.sensors import (
    clipping,
    control,
    drift,
    excursions,
    matching,
    sketches,
    thresholds,
    traces,
    variation,
)
from waferline.sources.tables import FEED_TABLES, table, tables


def sensor_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-pass sensor means with the tool's control limits, flagging outliers and runs."""
    return control.build_control_chart(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Pp and Ppk for each tool's main sensors."""
    return control.compute_process_capability(table(spark, data_dir, "sensor_readings"))


def clipped_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control limits per tool and sensor after removing outliers by sigma clipping."""
    return clipping.compute_clipped_limits(table(spark, data_dir, "sensor_readings"))


def sensor_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alarm threshold per step and sensor that best identifies failing passes."""
    return thresholds.compute_alarm_thresholds(*tables(spark, data_dir, *FEED_TABLES))


def sensor_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA of each tool's hourly sensor medians and flag excessive drift."""
    return drift.detect_drift(table(spark, data_dir, "sensor_readings"))


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tool's sensor history into stable segments at its change points."""
    return drift.detect_change_points(table(spark, data_dir, "sensor_readings"))


def pressure_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-pressure excursions with their peak pressure and minimum RF power."""
    return excursions.detect_pressure_excursions(
        table(spark, data_dir, "sensor_readings")
    )


def tool_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's sensor distributions with those of other tools of the same type."""
    return matching.compare_tools_to_peers(
        *tables(spark, data_dir, "sensor_readings", "dim_equipment")
    )


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing readings and stuck sensors during process steps."""
    return traces.compute_sensor_coverage(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def align_sensor_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pass's readings to a common time grid so traces can be overlaid."""
    return traces.resample_traces(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def trace_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average, trend and largest jump of each trace."""
    return traces.summarize_trace_shapes(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def golden_trace_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trace's deviation from the golden (median) trace of its step."""
    return traces.compute_golden_deviation(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles per tool and sensor."""
    return sketches.estimate_quantiles(table(spark, data_dir, "sensor_readings"))


def approx_distinct_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct wafer counts per tool."""
    return sketches.estimate_distinct_wafers(table(spark, data_dir, "sensor_readings"))


def sensor_variation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, within-tool, within-day and within-pass variance per step and sensor."""
    return variation.decompose_variance(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )
