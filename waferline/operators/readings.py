"""Views of the sensor history that are independent of the delivery date (`dt`)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import ETCH_STEP, MAIN_SENSORS, NOMINAL, SENSOR_COLUMNS, TOLERANCE
from waferline.functions.numbers import is_finite, lookup_by_sensor
from waferline.operators.intervals import join_intervals
from waferline.operators.joins import drop_null_rows
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.steps import PASS_KEY, flatten_steps

TOOL_SENSOR_KEY = ["equipment_id", "sensor_name"]


def filter_valid_readings(
    readings: DataFrame, sensors: Sequence[str] | None = MAIN_SENSORS
) -> DataFrame:
    """Keep finite readings of `sensors` that have a tool id. None matches any non-null sensor."""
    sensor_name = F.col("sensor_name")
    sensor_filter = (
        sensor_name.isNotNull() if sensors is None else sensor_name.isin(*sensors)
    )
    return (
        drop_null_rows(readings, "equipment_id")
        .filter(sensor_filter & is_finite("sensor_value"))
        .drop("dt")
    )


def value_for_sensor(sensor: str) -> Column:
    """Return `sensor_value` for rows from `sensor`, and null otherwise."""
    return F.when(F.col("sensor_name") == sensor, F.col("sensor_value"))


def band_offset() -> Column:
    """Return a main sensor's deviation from nominal, scaled so its tolerance limits are -1 and 1."""
    return (F.col("sensor_value") - lookup_by_sensor(NOMINAL)) / lookup_by_sensor(
        TOLERANCE
    )


def per_sensor_aggregates(
    agg_func: Callable[[Column], Column], sensors: Sequence[str] = MAIN_SENSORS
) -> list[Column]:
    """Build one aggregate expression per sensor, aliased `pressure`, `rf_power` and `gas_flow`."""
    return [
        agg_func(value_for_sensor(sensor)).alias(SENSOR_COLUMNS[sensor])
        for sensor in sensors
    ]


def join_readings_to_passes(readings: DataFrame, passes: DataFrame) -> DataFrame:
    """Join each reading to every pass of the same wafer and tool whose interval contains it."""
    return join_intervals(readings, passes, WAFER_TOOL_KEY)


def pass_means(readings: DataFrame, passes: DataFrame) -> DataFrame:
    """Compute `avg_value` per pass and main sensor, omitting combinations with no readings."""
    return (
        join_readings_to_passes(filter_valid_readings(readings), passes)
        .groupBy(*PASS_KEY, "sensor_name")
        .agg(F.avg("sensor_value").alias("avg_value"))
    )


def step_signatures(
    readings: DataFrame,
    logs: DataFrame,
    step_name: str = ETCH_STEP,
    sensors: Sequence[str] = MAIN_SENSORS,
) -> DataFrame:
    """Compute each wafer's sensor means over all runs of a step, dropping wafers missing a sensor.

    Each reading is counted once, even if it falls within several overlapping runs.
    """
    step_runs = (
        flatten_steps(logs)
        .filter(F.col("step_name") == step_name)
        .select(*WAFER_TOOL_KEY, "start_time", "end_time")
        .distinct()
    )
    matched = join_intervals(
        filter_valid_readings(readings, sensors), step_runs, WAFER_TOOL_KEY, "left_semi"
    )
    means = matched.groupBy("wafer_id").agg(*per_sensor_aggregates(F.avg, sensors))
    return drop_null_rows(means, *means.columns)
