"""Queries that train and apply models on a directory of history tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.models import (
    attribution,
    faults,
    forecast,
    prediction,
    signatures,
    tool_faults,
)
from waferline.sources.tables import FEED_TABLES, tables


def predict_wafer_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wafer's actual yield and the yield predicted from its process data."""
    return prediction.predict_yield(*tables(spark, data_dir, *FEED_TABLES))


def classify_failure_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wafer's actual failure reason and the reason predicted from its process data."""
    return prediction.classify_failures(*tables(spark, data_dir, *FEED_TABLES))


def detect_step_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score for every pilot step, including unlabelled steps."""
    return prediction.score_steps(
        *tables(spark, data_dir, "pilot_steps", "pilot_samples")
    )


def multivariate_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each pass's combined pressure, power and gas flow are for its step."""
    return faults.fault_scores(*tables(spark, data_dir, *FEED_TABLES))


def similar_etch_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each wafer that failed at etch."""
    return signatures.find_similar_wafers(*tables(spark, data_dir, *FEED_TABLES))


def cluster_etch_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wafers into four etch regimes using unsupervised clustering."""
    return signatures.cluster_wafers(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )


def forecast_tool_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the yield of the next wafers processed by each tool."""
    return forecast.forecast_tools(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def tool_yield_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tool's effect on yield, controlling for other tools on its wafers' routes."""
    return attribution.estimate_tool_effects(
        *tables(spark, data_dir, "wafer_logs", "yield_results")
    )


def explain_yield_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each low-yield wafer's loss to the likeliest steps, tools and sensor behaviour."""
    return attribution.explain_losses(
        *tables(spark, data_dir, *FEED_TABLES, "dim_equipment")
    )


def predict_tool_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pass's fault risk from its tool's history before the pass starts."""
    return tool_faults.predict_fault_risks(
        *tables(spark, data_dir, "sensor_readings", "wafer_logs")
    )
