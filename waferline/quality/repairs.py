"""Repair readings that would otherwise not match any step.

Each repair is computed on the distinct keys that may need it and materialized as a corrections
table. These tables are normally small, so applying them does not shuffle the readings.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import MAIN_SENSORS
from waferline.functions.clock import SECONDS_PER_HOUR, interval_seconds
from waferline.functions.numbers import false_if_null
from waferline.operators.intervals import join_intervals
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.steps import passes
from waferline.scratch import materialize

WAFER_TOOL_TIME_KEY = [*WAFER_TOOL_KEY, "reading_time"]


def repair_readings(
    readings: DataFrame, logs: DataFrame, grace_sec: int = 60
) -> DataFrame:
    """Return all readings, corrected where the logs are unambiguous, with a flag per repair type.

    Repairs are applied in order:

    1. A tool or sensor name that differs from a known one only in case or surrounding spaces is
       replaced with the canonical name.
    2. A null wafer id is filled in if exactly one wafer was on the tool at that time.
    3. A timestamp more than `grace_sec` outside all passes is shifted by one hour if exactly one
       direction puts it inside a pass.
    """
    step_passes = materialize(passes(logs))
    repaired = _fix_clock_skew(
        _fix_wafer_ids(_fix_names(readings, step_passes), step_passes),
        step_passes,
        grace_sec,
    )
    return repaired.select(
        *readings.columns, "name_fixed", "wafer_fixed", "clock_fixed"
    )


def _fix_names(readings: DataFrame, step_passes: DataFrame) -> DataFrame:
    tool_lookup = step_passes.groupBy(_normalize_name("equipment_id")).agg(
        _single_value_or_null("equipment_id").alias("tool")
    )
    sensor_map_args = [
        F.lit(spelling) for name in MAIN_SENSORS for spelling in (name.lower(), name)
    ]
    canonical_tool = F.col("tool")
    canonical_sensor = F.create_map(*sensor_map_args)[_normalize_name("sensor_name")]
    is_misspelt = (canonical_tool != F.col("equipment_id")) | (
        canonical_sensor != F.col("sensor_name")
    )
    return (
        readings.select("*", _normalize_name("equipment_id"))
        .join(materialize(tool_lookup), "folded", "left")
        .withColumn("name_fixed", false_if_null(is_misspelt))
        .withColumn("equipment_id", F.coalesce(canonical_tool, "equipment_id"))
        .withColumn("sensor_name", F.coalesce(canonical_sensor, "sensor_name"))
    )


def _fix_wafer_ids(readings: DataFrame, step_passes: DataFrame) -> DataFrame:
    tool_time_key = ["equipment_id", "reading_time"]
    null_wafer_keys = (
        readings.filter(F.col("wafer_id").isNull()).select(*tool_time_key).distinct()
    )
    corrections = (
        join_intervals(null_wafer_keys, step_passes, ["equipment_id"])
        .groupBy(*tool_time_key)
        .agg(_single_value_or_null("wafer_id").alias("correction"))
        .withColumn("wafer_id", F.lit(None).cast("string"))
    )
    return _apply_corrections(readings, corrections, "wafer_id", "wafer_fixed")


def _fix_clock_skew(
    readings: DataFrame, step_passes: DataFrame, grace_sec: int
) -> DataFrame:
    grace = interval_seconds(grace_sec)
    reading_time = F.col("reading_time")
    padded_passes = step_passes.withColumns(
        {
            "start_time": F.col("start_time") - grace,
            "end_time": F.col("end_time") + grace,
        }
    )
    reading_keys = drop_null_rows(
        readings.select(*WAFER_TOOL_TIME_KEY), *WAFER_TOOL_TIME_KEY
    )
    unmatched = join_intervals(
        reading_keys, padded_passes, WAFER_TOOL_KEY, "left_anti"
    ).distinct()
    shifted = unmatched.select(
        *WAFER_TOOL_KEY,
        reading_time.alias("reported"),
        F.explode(
            F.array(
                reading_time - interval_seconds(SECONDS_PER_HOUR),
                reading_time + interval_seconds(SECONDS_PER_HOUR),
            )
        ).alias("reading_time"),
    )
    corrections = (
        join_intervals(shifted, step_passes, WAFER_TOOL_KEY, "left_semi")
        .groupBy(*WAFER_TOOL_KEY, "reported")
        .agg(_single_value_or_null("reading_time").alias("correction"))
        .withColumnRenamed("reported", "reading_time")
    )
    return _apply_corrections(readings, corrections, "reading_time", "clock_fixed")


def _apply_corrections(
    readings: DataFrame, corrections: DataFrame, column: str, flag_column: str
) -> DataFrame:
    joined = join_aggregates(
        readings,
        materialize(drop_null_rows(corrections, "correction")),
        WAFER_TOOL_TIME_KEY,
    )
    updates = {
        flag_column: F.col("correction").isNotNull(),
        column: F.coalesce("correction", column),
    }
    return joined.withColumns(updates).drop("correction")


def _single_value_or_null(column: str) -> Column:
    """Aggregate to the group's value if it has exactly one distinct non-null value, else null."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def _normalize_name(column: str) -> Column:
    return F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    ).alias("folded")
