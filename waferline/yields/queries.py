"""Entry points that run the yield reports on a directory of history tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.sources.tables import FEED_TABLES, table, tables
from waferline.yields import parameters, reports, tools


def daily_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily yield statistics with the previous day's mean and a seven-day moving average."""
    return reports.compute_daily_trend(table(spark, data_dir, "yield_results"))


def batch_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield statistics, the failure count and the lowest-yield wafer for each batch."""
    return reports.summarize_batches(table(spark, data_dir, "yield_results"))


def low_yield_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wafers whose yield is abnormally low for their batch."""
    return reports.detect_low_yield_outliers(table(spark, data_dir, "yield_results"))


def failure_loss_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure reasons by total yield loss."""
    return reports.compute_loss_pareto(table(spark, data_dir, "yield_results"))


def yield_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yield by week, tool type and tool."""
    inputs = tables(spark, data_dir, "wafer_logs", "yield_results", "dim_equipment")
    return reports.build_tool_rollup(*inputs)


def tool_commonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's yield with that of the other tools at the same step using a t-test."""
    return tools.compute_tool_commonality(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def tool_pair_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected yield for each pair of tools used on a wafer at different steps."""
    return tools.compute_pair_yield(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def yield_by_tool_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield per tool and model, for comparison before and after upgrades."""
    table_names = ("wafer_logs", "yield_results", "dim_equipment", "equipment_updates")
    return tools.compute_yield_by_model(*tables(spark, data_dir, *table_names))


def parameter_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each step's duration and mean sensor values with yield."""
    return parameters.compute_yield_correlations(*tables(spark, data_dir, *FEED_TABLES))


def etch_process_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yield by etch pressure and duration bins to show the safe process window."""
    return parameters.compute_process_window(*tables(spark, data_dir, *FEED_TABLES))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of pressure against yield, stratified to retain rare low yields."""
    return parameters.build_scatter_sample(*tables(spark, data_dir, *FEED_TABLES))
