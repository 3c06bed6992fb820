"""The process fact table: readings joined to the same day's steps, aggregated and pivoted.

`scope` lists the extra key columns that isolate independent runs. It defaults to the run date, so
a multi-day backfill equals the union of its single-day runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import MAIN_SENSORS
from waferline.functions import moments
from waferline.functions.numbers import finite_or_null, is_finite
from waferline.operators.intervals import join_intervals
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.schemas import FACT_STATISTICS
from waferline.scratch import materialize

DAILY_SCOPE = ("dt",)
WAFER_TOOL_KEY = ["wafer_id", "equipment_id"]
STEP_KEY = ["wafer_id", "step_id", "equipment_id"]


def join_readings_to_steps(
    readings: DataFrame, steps: DataFrame, scope: Sequence[str] = DAILY_SCOPE
) -> DataFrame:
    """Join each reading to the steps running on its wafer and tool, with inclusive time bounds."""
    return join_intervals(readings, steps, [*scope, *WAFER_TOOL_KEY])


def step_statistics(
    readings: DataFrame, steps: DataFrame, scope: Sequence[str] = DAILY_SCOPE
) -> DataFrame:
    """Compute the count, mean, min, max and sample stddev of finite values per step and sensor."""
    stat_exprs = _statistics(F.col("sensor_value"))
    return (
        _weighted_matches(readings, steps, scope)
        .groupBy(*scope, *STEP_KEY, "sensor_name")
        .agg(
            moments.weighted_count("sensor_value", "copies").alias("value_count"),
            *[expr.alias(f"{name}_value") for name, expr in stat_exprs.items()],
        )
    )


def _weighted_matches(
    readings: DataFrame, steps: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join readings to deduplicated steps, replacing non-finite sensor values with null.

    Duplicate steps are collapsed into a `copies` weight before the join, so a repeatedly delivered
    log does not cause join fan-out.
    """
    weighted_steps = steps.groupBy(*scope, *STEP_KEY, "start_time", "end_time").agg(
        F.count("*").alias("copies")
    )
    cleaned_readings = readings.withColumn(
        "sensor_value", finite_or_null("sensor_value")
    )
    return join_readings_to_steps(cleaned_readings, weighted_steps, scope)


def _statistics(value: Column) -> dict[str, Column]:
    sum_squares = moments.weighted_comoment(value, value, "copies")
    stddev = moments.sample_stddev(sum_squares, moments.weighted_count(value, "copies"))
    return {
        "avg": moments.weighted_mean(value, "copies"),
        "min": F.min(value),
        "max": F.max(value),
        "stddev": moments.zero_if_constant(stddev, F.min(value), F.max(value)),
    }


def pivot_statistics(
    stats_df: DataFrame,
    sensors: Sequence[str] = MAIN_SENSORS,
    statistics: Sequence[str] = FACT_STATISTICS,
    scope: Sequence[str] = DAILY_SCOPE,
) -> DataFrame:
    """Pivot to one row per step with `<sensor>_<statistic>` columns; "min" is also supported."""
    keys = [*scope, *STEP_KEY]
    if not sensors:
        return stats_df.select(*keys).distinct()
    agg_exprs = [
        F.max(f"{statistic}_value").alias(statistic) for statistic in statistics
    ]
    col_names = [
        f"{sensor}_{statistic}" for sensor in sensors for statistic in statistics
    ]
    return (
        stats_df.groupBy(*keys)
        .pivot("sensor_name", list(sensors))
        .agg(*agg_exprs)
        .toDF(*keys, *col_names)
    )


def pivot_all_sensors(
    readings: DataFrame, steps: DataFrame, scope: Sequence[str] = DAILY_SCOPE
) -> DataFrame:
    """Pivot statistics for all sensors with finite values, lowercasing names like a warehouse."""
    valid_df = drop_null_rows(readings, "sensor_name").filter(is_finite("sensor_value"))
    lowercased_df = valid_df.withColumn("sensor_name", F.lower("sensor_name"))
    stats_df = materialize(step_statistics(lowercased_df, steps, scope))
    max_sensors = int(readings.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    sensors = sorted(
        row[0]
        for row in stats_df.select("sensor_name").distinct().take(max_sensors + 1)
    )
    if len(sensors) > max_sensors:
        raise ValueError(
            f"More than {max_sensors} sensors; raise spark.sql.pivotMaxValues to pivot them"
        )
    return pivot_statistics(stats_df, sensors, scope=scope)


def process_measurements(
    readings: DataFrame,
    steps: DataFrame,
    sensors: Sequence[str] | None = MAIN_SENSORS,
    scope: Sequence[str] = DAILY_SCOPE,
    step_name: str | None = None,
) -> DataFrame:
    """Return one row per input step with its sensor statistics, or nulls if it has no readings.

    A wafer's repeated runs of a step on the same tool are aggregated together and share statistics.
    If `sensors` is None, the columns come from `pivot_all_sensors`. If `step_name` is set, only its
    rows are returned, and only steps that share their grouping key are joined to readings.
    """
    keys, output_steps = [*scope, *STEP_KEY], steps
    if step_name is not None:
        output_steps = steps.filter(F.col("step_name") == step_name)
        steps = join_aggregates(
            steps, output_steps.select(*keys).distinct(), keys, "left_semi"
        )
    if sensors is None:
        # Map the Greek letter mu to the micro sign, since they collide in case-insensitive tables.
        sensor_name = F.replace(
            F.lower("sensor_name"), F.lit("\u03bc"), F.lit("\u00b5")
        )
        wide_df = pivot_all_sensors(
            readings.withColumn("sensor_name", sensor_name), steps, scope
        )
    else:
        wide_df = _pivot_named_sensors(readings, steps, sensors, scope)
    step_attributes = output_steps.select(
        "wafer_id", "step_id", "step_name", "equipment_id", "duration_sec", *scope
    )
    return join_aggregates(step_attributes, drop_null_rows(wide_df, "step_id"), keys)


def _pivot_named_sensors(
    readings: DataFrame, steps: DataFrame, sensors: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Pivot statistics for a known list of sensors in a single conditional aggregation."""
    sensor_name = F.col("sensor_name")
    keys = [*scope, *STEP_KEY]
    agg_exprs = []
    for sensor in sensors:
        stat_exprs = _statistics(F.when(sensor_name == sensor, F.col("sensor_value")))
        agg_exprs += [
            stat_exprs[stat].alias(f"{sensor}_{stat}") for stat in FACT_STATISTICS
        ]
    matched_df = _weighted_matches(
        readings.filter(sensor_name.isin(*sensors)), steps, scope
    )
    return (
        matched_df.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else matched_df.select(*keys)
    )


def profile_columns(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the non-null count, null count and mean of each numeric column not in `keys`.

    Columns are referenced by position, because data-derived names may contain any character.
    """
    column_structs = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"_{index}").alias("value"))
        for index, name in enumerate(wide_df.columns)
        if name not in keys
    ]
    struct_array = F.array(*column_structs).cast(
        "array<struct<column_name: string, value: double>>"
    )
    return (
        wide_df.toDF(*[f"_{index}" for index in range(len(wide_df.columns))])
        .select(F.inline(struct_array))
        .groupBy("column_name")
        .agg(
            F.count("value").alias("filled_rows"),
            F.count_if(F.col("value").isNull()).alias("null_rows"),
            F.avg("value").alias("column_mean"),
        )
    )
