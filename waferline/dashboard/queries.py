"""Dashboard queries over a directory of historical tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.dashboard import panels, view
from waferline.fab import ETCH_STEP, PRESSURE
from waferline.functions import text
from waferline.operators.measurements import process_measurements
from waferline.operators.results import YIELD_COLUMN
from waferline.operators.steps import flatten_steps
from waferline.scratch import materialize, resolve_output_dir
from waferline.sources.tables import table, tables


def etch_yield_view(
    spark: SparkSession, data_dir: str, step_name: str | None = ETCH_STEP
) -> DataFrame:
    """Join yield results to etch runs and equipment, and register the result as a temp view."""
    readings, logs = tables(spark, data_dir, "sensor_readings", "wafer_logs")
    results, equipment = tables(spark, data_dir, "yield_results", "dim_equipment")
    steps = flatten_steps(logs, "dt")
    measurements = process_measurements(
        readings, steps, [PRESSURE], step_name=step_name
    )
    return view.register_view(
        view.yield_view(results, materialize(measurements), equipment, step_name)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four dashboard datasets from one snapshot of the etch view and return a summary."""
    path = resolve_output_dir(spark, output, "dashboard")
    return panels.refresh(etch_yield_view(spark, data_dir), path)


def average_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yield across all results, the dashboard's main KPI."""
    return panels.average_yield(table(spark, data_dir, "yield_results"))


def yield_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield by date across all steps, with one series per tool type."""
    results, logs, equipment = tables(
        spark, data_dir, "yield_results", "wafer_logs", "dim_equipment"
    )
    runs = view.join_equipment(flatten_steps(logs), equipment).select(
        "wafer_id", "tool_type"
    )
    return panels.yield_over_time(view.join_facts(results, runs))


def pressure_vs_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean etch pressure versus yield on etchers, labelled by failure reason."""
    return panels.pressure_vs_yield(etch_yield_view(spark, data_dir))


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yield results per failure reason."""
    return panels.failure_counts(table(spark, data_dir, "yield_results"))


def failures_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure reasons by descending frequency."""
    return panels.failures_by_frequency(table(spark, data_dir, "yield_results"))


def filter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yield results that are not marked as passing."""
    return panels.exclude_passing_wafers(table(spark, data_dir, "yield_results"))


def filter_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged etch runs."""
    return view.filter_by_step(
        flatten_steps(table(spark, data_dir, "wafer_logs"), "dt")
    )


def join_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join logged steps to the equipment dimension to add the tool type."""
    logs, equipment = tables(spark, data_dir, "wafer_logs", "dim_equipment")
    return view.join_equipment(flatten_steps(logs, "dt"), equipment)


def filter_tool_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged steps that ran on an etcher, regardless of step name."""
    return panels.filter_by_tool_type(join_equipment(spark, data_dir))


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each result's yield as a percentage string for display."""
    results = table(spark, data_dir, "yield_results")
    return results.select(
        "wafer_id",
        "dt",
        YIELD_COLUMN,
        text.format_percent(YIELD_COLUMN).alias("yield_text"),
    )
