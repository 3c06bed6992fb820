"""Fault risk prediction for each pass, based on its tool's history before the pass starts.

Faults occur in bursts, so the model uses the tool's fault rate over several lookback windows as
features, along with the tool and step IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import (
    POWER_DROP_THRESHOLD,
    PRESSURE,
    RF_POWER,
    PRESSURE_SPIKE_THRESHOLD,
)
from waferline.functions.clock import (
    SECONDS_PER_HOUR,
    date_of,
    interval_seconds,
    time_bin,
)
from waferline.models.linear import predict_class_probabilities
from waferline.operators.days import distinct_days
from waferline.operators.joins import join_aggregates, union_by_name
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.readings import (
    per_sensor_aggregates,
    filter_valid_readings,
    value_for_sensor,
    join_readings_to_passes,
)
from waferline.operators.running import with_running_columns
from waferline.operators.steps import PASS_KEY, passes
from waferline.scratch import materialize

MIN_FAULT_EVENTS = 2
LOOKBACK_HOURS = (2, 6, 24, 72)
FAULT_RATE_THRESHOLDS = (0, 0.04, 0.08, 0.15)
# Pseudocount of fault-free passes, which smooths the fault rate of tools with little history.
PRIOR_PASSES = 3
# Round outputs for reproducibility: distributed floating-point sums vary slightly between runs.
_ROUND_DIGITS = 6


def predict_fault_risks(
    readings: DataFrame, logs: DataFrame, test_days: int = 7, penalty: float = 10.0
) -> DataFrame:
    """Return every pass with `is_test`, `is_faulty` and a predicted `risk` between 0 and 1.

    Passes that start on the last `test_days` dates are held out, and the model is trained on those
    that ended before these dates. A pass's features use only passes that ended before it started.
    """
    passes_df = materialize(_with_fault_labels(readings, passes(logs)))
    dates = distinct_days(passes_df.select(date_of("start_time").alias("dt")))
    first_test_day = F.lit(min(dates[-test_days:], default=None)).cast("date")

    features_df = materialize(_with_history_features(passes_df))
    train_df = features_df.filter(date_of("end_time") < first_test_day)
    labelled_df = train_df.withColumn("label", F.col("is_faulty").cast("int"))
    return predict_class_probabilities(labelled_df, features_df, 2, penalty).select(
        *PASS_KEY,
        (date_of("start_time") >= first_test_day).alias("is_test"),
        "is_faulty",
        F.round(F.col("probabilities")[1], _ROUND_DIGITS).alias("risk"),
    )


def _with_fault_labels(readings: DataFrame, passes_df: DataFrame) -> DataFrame:
    """Flag passes with at least `MIN_FAULT_EVENTS` simultaneous pressure spikes and power drops."""
    is_abnormal = (value_for_sensor(PRESSURE) > PRESSURE_SPIKE_THRESHOLD) | (
        value_for_sensor(RF_POWER) < POWER_DROP_THRESHOLD
    )
    fault_events = (
        filter_valid_readings(readings, [PRESSURE, RF_POWER])
        .filter(is_abnormal)
        .groupBy(*WAFER_TOOL_KEY, "reading_time")
        .agg(*per_sensor_aggregates(F.count, [PRESSURE, RF_POWER]))
        .filter("pressure > 0 AND rf_power > 0")
    )
    event_counts = (
        join_readings_to_passes(fault_events, passes_df).groupBy(*PASS_KEY).count()
    )
    is_faulty = (F.zeroifnull("count") >= MIN_FAULT_EVENTS).alias("is_faulty")
    return join_aggregates(passes_df, event_counts, PASS_KEY).select(
        *PASS_KEY, is_faulty
    )


def _with_history_features(passes_df: DataFrame) -> DataFrame:
    """Add `factors`. Lookback counts are differences of per-tool running totals at window bounds."""
    # Lookups sort before end events with the same timestamp, so those passes are not yet counted.
    end_events = passes_df.selectExpr(
        "equipment_id",
        "end_time AS time",
        "1 AS ended",
        "CAST(is_faulty AS INT) AS failed",
    )
    lookups = passes_df.withColumn(
        "hours", F.explode(F.lit([0, *LOOKBACK_HOURS]))
    ).withColumns(
        {
            "time": F.col("start_time")
            - interval_seconds(F.col("hours") * SECONDS_PER_HOUR),
            "ended": F.lit(0),
        }
    )
    running_totals = with_running_columns(
        union_by_name(lookups, end_events),
        ["equipment_id"],
        ["time", "ended"],
        time_bin("time", SECONDS_PER_HOUR),
        totals={"passes": F.col("ended"), "faults": F.col("failed")},
    )

    def count_in_lookback(hours: int, total_col: str) -> Column:
        sign = F.when(F.col("hours") == 0, 1).when(F.col("hours") == hours, -1)
        return F.sum(sign * F.col(total_col))

    factors = [
        F.format_string("step %d", "step_id"),
        F.format_string("tool %s", "equipment_id"),
    ]
    for hours in LOOKBACK_HOURS:
        fault_rate = count_in_lookback(hours, "faults") / (
            count_in_lookback(hours, "passes") + PRIOR_PASSES
        )
        factors += [
            F.when(fault_rate > threshold, f"over {threshold} in {hours} h")
            for threshold in FAULT_RATE_THRESHOLDS
        ]
    lookups_by_pass = running_totals.filter(F.col("ended") == 0).groupBy(
        *PASS_KEY, "is_faulty"
    )
    return lookups_by_pass.agg(F.array_compact(F.array(*factors)).alias("factors"))
