"""Data quality audits over a directory of history tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.quality import (
    arrivals,
    dimension_changes,
    reconciliation,
    repairs,
    validation,
)
from waferline.scratch import resolve_output_dir
from waferline.sources.tables import FEED_TABLES, table, tables


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per site and day whether all three feeds arrived and the sensor feed was on time."""
    return arrivals.feed_completeness(table(spark, data_dir, "feed_files"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of readings and of logs by days from event to arrival."""
    return arrivals.lateness_distribution(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def validate_sensor_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split readings into accepted and quarantined rows; return the latter with their reasons."""
    readings, equipment = tables(spark, data_dir, "sensor_readings", "dim_equipment")
    path = resolve_output_dir(spark, output, "validated")
    return validation.quarantine_invalid_readings(readings, equipment, path)


def validate_wafer_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wafer log issues that would distort the process fact table."""
    inputs = tables(spark, data_dir, "wafer_logs", "dim_equipment", "dim_process_steps")
    return validation.count_log_issues(*inputs)


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings matched or dropped by the daily join, per day, tool and outcome."""
    return reconciliation.match_outcomes(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def reconcile_wafer_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each wafer has missing, duplicate or conflicting records across the feeds."""
    return reconciliation.reconcile_wafers(*tables(spark, data_dir, *FEED_TABLES))


def repair_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelt names, missing wafer ids and one-hour clock skew in the readings."""
    return repairs.repair_readings(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timestamped log of the tools and route steps each site added, changed or removed."""
    return dimension_changes.build_change_log(table(spark, data_dir, "feed_files"))
