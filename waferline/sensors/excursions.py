"""Pressure excursion detection by sessionizing consecutive high-pressure samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import PRESSURE, RF_POWER, PRESSURE_SPIKE_THRESHOLD
from waferline.functions.clock import SECONDS_PER_HOUR, interval_seconds, time_bin
from waferline.functions.numbers import false_if_null
from waferline.operators.intervals import join_intervals
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.readings import filter_valid_readings, value_for_sensor
from waferline.operators.running import with_running_columns
from waferline.scratch import materialize


def detect_pressure_excursions(readings: DataFrame, max_gap_sec: int = 60) -> DataFrame:
    """Return each run of consecutive high-pressure samples with its peak and minimum RF power."""
    valid_readings = drop_null_rows(
        filter_valid_readings(readings, [PRESSURE, RF_POWER]),
        "wafer_id",
        "reading_time",
    )
    excursions = materialize(
        _aggregate_excursions(_get_high_pressure_samples(valid_readings, max_gap_sec))
    )
    # Excursions match their own pressure readings, so the join keeps those with no power reading.
    return (
        join_intervals(valid_readings, excursions, WAFER_TOOL_KEY)
        .groupBy(*excursions.columns)
        .agg(F.min(value_for_sensor(RF_POWER)).alias("min_power"))
        .withColumnsRenamed({"start_time": "first_time", "end_time": "last_time"})
    )


def _get_high_pressure_samples(readings: DataFrame, max_gap_sec: int) -> DataFrame:
    """Return samples above the spike threshold; `continues` flags those extending an excursion."""
    pressures = readings.filter(F.col("sensor_name") == PRESSURE)
    spike_keys = pressures.filter(
        F.col("sensor_value") > PRESSURE_SPIKE_THRESHOLD
    ).select(*WAFER_TOOL_KEY)
    samples = (
        join_aggregates(pressures, spike_keys.distinct(), WAFER_TOOL_KEY, "left_semi")
        .groupBy(*WAFER_TOOL_KEY, "reading_time")
        .agg(F.max("sensor_value").alias("pressure"))
    )
    time = F.col("reading_time")
    is_high = F.col("pressure") > PRESSURE_SPIKE_THRESHOLD
    with_previous = with_running_columns(
        samples,
        WAFER_TOOL_KEY,
        ["reading_time"],
        time_bin(time, SECONDS_PER_HOUR),
        previous={"high_before": F.when(is_high, time)},
    )
    is_continuation = false_if_null(
        time - F.col("high_before") <= interval_seconds(max_gap_sec)
    )
    return with_previous.filter(is_high).select(
        *samples.columns, is_continuation.alias("continues")
    )


def _aggregate_excursions(high_samples: DataFrame) -> DataFrame:
    sessionized = with_running_columns(
        materialize(high_samples),
        WAFER_TOOL_KEY,
        ["reading_time"],
        time_bin("reading_time", SECONDS_PER_HOUR),
        latest={"start_time": F.when(~F.col("continues"), F.col("reading_time"))},
    )
    return sessionized.groupBy(*WAFER_TOOL_KEY, "start_time").agg(
        F.max("reading_time").alias("end_time"),
        F.count("*").alias("sample_count"),
        F.max("pressure").alias("peak_pressure"),
    )
