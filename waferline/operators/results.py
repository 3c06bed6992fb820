"""Derive final yields and step-level failure attribution from wafer test results.

A wafer is tested several times and its yield can only decrease, so its lowest result is final.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import ANOMALY_SUFFIX
from waferline.functions.numbers import finite_or_null
from waferline.functions.ranking import first_row_by, latest_first, nulls_last
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.operators.steps import PASS_KEY, extract_valid_steps

YIELD_COLUMN = "final_yield_percentage"
REASON_COLUMN = "failure_reason_code"


def valid_results(results: DataFrame) -> DataFrame:
    """Keep results with a non-null `wafer_id` and a yield between 0 and 100."""
    return drop_null_rows(results, "wafer_id").filter(
        F.col(YIELD_COLUMN).between(0, 100)
    )


def wafer_yields(results: DataFrame, *group_columns: str) -> DataFrame:
    """Compute `wafer_yield`, the minimum valid yield, per wafer and any extra `group_columns`."""
    grouped = valid_results(results).groupBy(*group_columns, "wafer_id")
    return grouped.agg(F.min(YIELD_COLUMN).alias("wafer_yield"))


def with_wafer_yield(df: DataFrame, results: DataFrame) -> DataFrame:
    """Add `wafer_yield`, dropping rows whose wafer has no valid result."""
    return join_aggregates(
        drop_null_rows(df, "wafer_id"), wafer_yields(results), ["wafer_id"], "inner"
    )


def wafers_failing_with(results: DataFrame, reason: str) -> DataFrame:
    """Return the distinct wafers that have any result with the given failure reason."""
    failed = drop_null_rows(results, "wafer_id").filter(F.col(REASON_COLUMN) == reason)
    return failed.select("wafer_id").distinct()


def with_failure_attribution(steps: DataFrame, results: DataFrame) -> DataFrame:
    """Add `is_blamed`, which is true if any of the wafer's failure reasons refers to the step."""
    join_keys = ["wafer_id", REASON_COLUMN]
    anomaly_results = drop_null_rows(results, "wafer_id").filter(
        F.col(REASON_COLUMN).endswith(ANOMALY_SUFFIX)
    )
    attributions = anomaly_results.select(
        *join_keys, F.lit(True).alias("is_blamed")
    ).distinct()
    keyed_steps = steps.withColumn(
        REASON_COLUMN, F.concat("step_name", F.lit(ANOMALY_SUFFIX))
    )
    return (
        join_aggregates(keyed_steps, attributions, join_keys)
        .drop(REASON_COLUMN)
        .fillna(False, ["is_blamed"])
    )


def passes_with_failure_attribution(logs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per pass, with its `is_blamed` flag."""
    steps = with_failure_attribution(extract_valid_steps(logs), results)
    return steps.groupBy(*PASS_KEY).agg(F.bool_or("is_blamed").alias("is_blamed"))


def select_final_results(
    snapshots: DataFrame, order_by: str | None = None
) -> DataFrame:
    """Select the lowest finite yield per wafer and batch, breaking ties by latest day, then reason.

    If an `order_by` column is given, such as a step number, select the last snapshot instead.
    """
    result_columns = [YIELD_COLUMN, REASON_COLUMN, "dt"]
    if order_by:
        final = F.max_by(F.struct(*result_columns), order_by)
    else:
        final = first_row_by(
            result_columns,
            nulls_last(YIELD_COLUMN),
            latest_first("dt"),
            nulls_last(REASON_COLUMN),
        )
    return (
        drop_null_rows(snapshots, "wafer_id")
        .withColumn(YIELD_COLUMN, finite_or_null(YIELD_COLUMN))
        .groupBy("wafer_id", "batch_id")
        .agg(final.alias("final"), F.count("*").alias("snapshot_count"))
        .select("wafer_id", "batch_id", "final.*", "snapshot_count")
    )
