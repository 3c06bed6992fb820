"""Encode a wafer's process history as named binary features (factors) for linear models.

A factor combines a `cause`, such as a tool or a sensor excursion, with a severity `grade`. Grades
are cumulative, so a severe anomaly also has all the lower grades. This lets a linear model fit a
nonlinear response, and lets attribution sum the grades into one effect per cause.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import join_aggregates, drop_null_rows, union_by_name
from waferline.operators.measurements import STEP_KEY
from waferline.operators.readings import (
    band_offset,
    filter_valid_readings,
    join_readings_to_passes,
)
from waferline.operators.steps import sort_by_start_time, passes

# All in units of the sensor's tolerance, i.e. half the width of its normal range.
EXCURSION_THRESHOLD = 2
SHIFT_THRESHOLD = 0.5
MEAN_OFFSET_THRESHOLDS = (3, 6, 12, 20)

EXCURSION_RATE_THRESHOLDS = (0.2, 0.35, 0.5)

TRANSITION_BUCKETS = 1 << 19


def symptoms(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect anomalies in the main sensors, returning one row per `keys`, `cause` and `grade`.

    Negative values are sensor error codes, not measurements, and are ignored.
    """
    is_excursion = F.abs(F.col("offset")) > EXCURSION_THRESHOLD
    excursion_offset = F.when(is_excursion, F.col("offset"))
    sensor_stats = (
        filter_valid_readings(readings)
        .filter(F.col("sensor_value") >= 0)
        .withColumn("offset", band_offset())
        .groupBy(*keys, "sensor_name")
        .agg(
            F.avg(is_excursion.cast("int")).alias("share"),
            (F.min(excursion_offset) < F.max(excursion_offset)).alias("is_repeated"),
            F.round(F.avg(F.abs("offset")), 6).alias("mean_offset"),
            F.round(F.avg(F.when(~is_excursion, F.col("offset"))), 6).alias("level"),
        )
    )

    def flag_anomaly(condition: Column, label: str, grade: str) -> Column:
        cause = F.concat("sensor_name", F.lit(f" {label}"))
        return F.when(
            condition, F.struct(cause.alias("cause"), F.lit(grade).alias("grade"))
        )

    excursion_rate = F.col("share")
    mean_offset = F.col("mean_offset")
    level_shift = F.col("level")
    anomalies = F.array(
        flag_anomaly(excursion_rate > 0, "excursions", "any"),
        flag_anomaly(F.col("is_repeated"), "excursions", "repeated"),
        *[
            flag_anomaly(excursion_rate > limit, "excursions", f"share {limit}")
            for limit in EXCURSION_RATE_THRESHOLDS
        ],
        *[
            flag_anomaly(mean_offset > limit, "excursions", f"offset {limit}")
            for limit in MEAN_OFFSET_THRESHOLDS
        ],
        flag_anomaly(level_shift > SHIFT_THRESHOLD, "runs high", "any"),
        flag_anomaly(level_shift < -SHIFT_THRESHOLD, "runs low", "any"),
    )
    return drop_null_rows(sensor_stats.select(*keys, F.inline(anomalies)), "cause")


def wafer_factors(
    readings: DataFrame, logs: DataFrame, handover_slots: int = TRANSITION_BUCKETS
) -> DataFrame:
    """Return each wafer's step, tool, sensor and interaction factors, and where they occurred.

    Interactions are tool-to-tool transitions, so their cardinality can be quadratic in the number
    of tools. Feature hashing into `handover_slots` buckets bounds the model size without dropping
    any. Transitions that collide share one weight, but each keeps its own `cause`.
    """
    runs = passes(logs)
    sensor_factors = symptoms(
        join_readings_to_passes(readings, runs), STEP_KEY
    ).withColumn("kind", F.lit("sensor"))
    tool_factors = runs.withColumns(
        {"kind": F.lit("tool"), "cause": F.concat(F.lit("ran on "), "equipment_id")}
    )
    rework_factors = (
        runs.groupBy("wafer_id", "step_id")
        .count()
        .filter(F.col("count") > 1)
        .withColumns({"kind": F.lit("step"), "cause": F.lit("reworked")})
    )
    name = F.concat_ws("|", F.col("step_id").cast("string"), "cause", "grade")
    bucket = F.concat(
        F.lit("handover "), F.pmod(F.xxhash64(name), handover_slots).cast("string")
    )
    factor = (
        F.when(F.col("kind") == "interaction", bucket).otherwise(name).alias("factor")
    )
    factors = union_by_name(
        sensor_factors, tool_factors, rework_factors, _tool_transitions(logs)
    )
    return factors.select(*STEP_KEY, "kind", "cause", factor)


def _tool_transitions(logs: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive tools in a wafer's process flow."""

    def label_transition(step: Column, index: Column) -> Column:
        previous_tool = F.get("flow", index - 1)["equipment_id"]
        cause = F.concat(step["equipment_id"], F.lit(" after "), previous_tool)
        return step.withField("cause", cause)

    flows = logs.select(
        "wafer_id", sort_by_start_time(F.col("process_flow")).alias("flow")
    )
    transitions = flows.select(
        "wafer_id", F.inline(F.transform("flow", label_transition))
    )
    return drop_null_rows(transitions, *STEP_KEY, "cause").withColumn(
        "kind", F.lit("interaction")
    )


def with_factor_sets(
    df: DataFrame, factors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `factors` array with the sorted, distinct factors for each key.

    Its size is bounded by the number of steps, tools and sensors, not by the row count.
    """
    factor_set = F.sort_array(F.collect_set("factor")).alias("factors")
    factor_sets = drop_null_rows(factors, *keys).groupBy(*keys).agg(factor_set)
    return join_aggregates(df, factor_sets, keys).withColumn(
        "factors", F.coalesce("factors", F.array())
    )
