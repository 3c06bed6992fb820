"""Alarm thresholds learned from the attribution of failures to passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import NOMINAL
from waferline.functions.numbers import lookup_by_sensor
from waferline.functions.ranking import first_row_by
from waferline.operators.joins import join_aggregates
from waferline.operators.readings import filter_valid_readings, join_readings_to_passes
from waferline.operators.results import passes_with_failure_attribution
from waferline.operators.running import with_running_columns
from waferline.operators.steps import PASS_KEY
from waferline.scratch import materialize

STEP_SENSOR_KEY = ["step_id", "sensor_name"]


def compute_alarm_thresholds(
    readings: DataFrame, logs: DataFrame, results: DataFrame
) -> DataFrame:
    """Find the threshold per step and main sensor that best identifies failure-attributed passes.

    A pass triggers an alarm if any reading deviates from nominal by more than `threshold`. All
    candidate thresholds are evaluated using cumulative sums in threshold order. The selected one
    maximizes the true positive rate minus the false positive rate (Youden's index).
    """
    deviation = F.abs(F.col("sensor_value") - lookup_by_sensor(NOMINAL))
    is_blamed = F.col("is_blamed")
    candidates = materialize(
        join_readings_to_passes(
            filter_valid_readings(readings),
            materialize(passes_with_failure_attribution(logs, results)),
        )
        .groupBy(*PASS_KEY, "sensor_name", is_blamed)
        .agg(F.max(deviation).alias("threshold"))
        .groupBy(*STEP_SENSOR_KEY, "threshold")
        .agg(
            F.count_if(is_blamed).alias("blamed"), F.count_if(~is_blamed).alias("other")
        )
    )
    class_counts = candidates.groupBy(*STEP_SENSOR_KEY).agg(
        F.sum("blamed").alias("blamed_count"), F.sum("other").alias("other_count")
    )
    no_alarm_totals = {"blamed_quiet": F.col("blamed"), "other_quiet": F.col("other")}
    output_cols = ["threshold", "caught_share", "false_alarm_share"]
    best_candidate = first_row_by(
        output_cols, F.col("false_alarm_share") - F.col("caught_share"), "threshold"
    )
    return (
        join_aggregates(
            with_running_columns(
                candidates, STEP_SENSOR_KEY, ["threshold"], totals=no_alarm_totals
            ),
            class_counts,
            STEP_SENSOR_KEY,
            "inner",
        )
        .filter(F.least("blamed_count", "other_count") > 0)
        .withColumn("caught_share", 1 - F.col("blamed_quiet") / F.col("blamed_count"))
        .withColumn(
            "false_alarm_share", 1 - F.col("other_quiet") / F.col("other_count")
        )
        .groupBy(*class_counts.columns)
        .agg(best_candidate.alias("best"))
        .select(*class_counts.columns, "best.*")
    )
