"""Sensor trace analysis. A trace is the time series of one sensor during one pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.fab import MAIN_SENSORS, SENSOR_COLUMNS
from waferline.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    date_of,
    micros_between,
    interval_seconds,
    time_bin,
)
from waferline.functions.moments import weighted_comoment, weighted_mean
from waferline.functions.numbers import integer_divide
from waferline.operators import intervals
from waferline.operators.joins import union_by_name
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.partitioning import join_width
from waferline.operators.quantiles import aggregate_with_quantiles
from waferline.operators.readings import (
    per_sensor_aggregates,
    filter_valid_readings,
    join_readings_to_passes,
)
from waferline.operators.repeats import repeat_rows
from waferline.operators.running import with_running_columns
from waferline.operators.steps import PASS_KEY, passes
from waferline.scratch import materialize

TRACE_KEY = [*PASS_KEY, "sensor_name"]


def summarize_trace_shapes(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each trace's time-weighted average, trend line endpoints and largest jump."""
    slope = F.try_divide("co_moment", "time_squares")
    trend_start, trend_end = (
        F.col("mean_value") + slope * (F.col(time_col) - F.col("mean_time"))
        for time_col in ("first_time", "last_time")
    )
    return _summarise(filter_valid_readings(readings, None), passes(logs)).select(
        *TRACE_KEY,
        "point_count",
        F.try_divide("area", F.col("last_time") - F.col("first_time")).alias(
            "weighted_avg"
        ),
        trend_start.alias("trend_start"),
        trend_end.alias("trend_end"),
        "max_jump",
    )


def compute_sensor_coverage(
    readings: DataFrame, logs: DataFrame, min_stuck_points: int = 5
) -> DataFrame:
    """Count silent and stuck passes and find the longest gap per tool, day and main sensor."""
    passes_df = passes(logs)
    pass_duration = micros_between("start_time", "end_time")
    longest_gap = F.greatest(
        "first_time", "max_gap", pass_duration - F.zeroifnull("last_time")
    )
    is_stuck = (F.col("point_count") >= min_stuck_points) & (
        F.col("lowest") == F.col("highest")
    )
    return (
        passes_df.withColumn("sensor_name", F.explode(F.lit(list(MAIN_SENSORS))))
        .join(_summarise(filter_valid_readings(readings), passes_df), TRACE_KEY, "left")
        .groupBy(
            "equipment_id", date_of("start_time").alias("start_date"), "sensor_name"
        )
        .agg(
            F.count("*").alias("pass_count"),
            F.count_if(F.col("point_count").isNull()).alias("silent_count"),
            F.count_if(is_stuck).alias("stuck_count"),
            (F.max(longest_gap) / MICROS_PER_SECOND).alias("longest_gap_sec"),
        )
    )


def _summarise(readings: DataFrame, passes_df: DataFrame) -> DataFrame:
    """Aggregate readings to one row per trace, with times in microseconds since the pass start.

    Each distinct timestamp starts as a single-point segment. Segments are merged within each time
    bin, reusing the join's partitioning, and then across bins, to avoid fully sorting a long trace.
    """
    points = readings.groupBy(*WAFER_TOOL_KEY, "sensor_name", "reading_time").agg(
        F.min("sensor_value").alias("lowest"), F.max("sensor_value").alias("highest")
    )
    joined_df = intervals.join_bucketed(
        intervals.bucket_readings(points),
        intervals.bucket_intervals(passes_df),
        WAFER_TOOL_KEY,
    )
    elapsed = micros_between("start_time", "reading_time").cast("double")
    segments = joined_df.withColumns(
        {
            "bin": time_bin("reading_time", intervals.BIN_SEC),
            "point_count": F.lit(1),
            **dict.fromkeys(["first_time", "mean_time", "last_time"], elapsed),
            **dict.fromkeys(
                ["first_value", "mean_value", "last_value"], F.col("highest")
            ),
            **dict.fromkeys(["area", "time_squares", "co_moment"], F.lit(0.0)),
            **dict.fromkeys(["max_gap", "max_jump"], F.lit(None).cast("double")),
        }
    )
    return _merge_segments(
        _merge_segments(segments, ["slot", "bin", *TRACE_KEY]), TRACE_KEY
    )


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive trace segments, interpolating linearly across the gaps between them."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    lagged_df = segments.withColumns(
        {
            "gap": F.col("first_time") - F.lag("last_time").over(window),
            "value_before": F.lag("last_value").over(window),
        }
    )
    value = F.col("first_value")
    prev_value = F.col("value_before")
    weight = F.col("point_count")
    return lagged_df.groupBy(*keys).agg(
        F.sum(weight).alias("point_count"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min_by("first_value", "first_time").alias("first_value"),
        F.max_by("last_value", "last_time").alias("last_value"),
        F.max(F.greatest("max_gap", "gap")).alias("max_gap"),
        F.max(F.greatest("max_jump", F.abs(value - prev_value))).alias("max_jump"),
        F.sum(
            F.col("area") + F.zeroifnull(F.col("gap") * (value + prev_value) / 2)
        ).alias("area"),
        weighted_mean("mean_time", weight).alias("mean_time"),
        weighted_mean("mean_value", weight).alias("mean_value"),
        *[
            (F.sum(name) + weighted_comoment("mean_time", mean_col, weight)).alias(name)
            for name, mean_col in (
                ("time_squares", "mean_time"),
                ("co_moment", "mean_value"),
            )
        ],
    )


def resample_traces(
    readings: DataFrame, logs: DataFrame, step_sec: int = 15
) -> DataFrame:
    """Resample each pass every `step_sec` seconds, forward-filling each main sensor's value."""
    passes_df = materialize(passes(logs))
    sensor_cols = list(SENSOR_COLUMNS.values())
    bucketed_df = intervals.repartition_by_bucket(
        filter_valid_readings(readings), WAFER_TOOL_KEY
    )
    samples = bucketed_df.groupBy(*WAFER_TOOL_KEY, "slot", "reading_time").agg(
        *per_sensor_aggregates(F.max)
    )
    joined_df = intervals.join_bucketed(
        samples, intervals.bucket_intervals(passes_df), WAFER_TOOL_KEY
    )
    pass_samples = joined_df.select(
        *PASS_KEY,
        micros_between("start_time", "reading_time").alias("elapsed"),
        *sensor_cols,
    )
    # Add half a microsecond so a grid point sorts after a sample with the same timestamp,
    # but before any later sample.
    grid = _build_time_grid(passes_df, step_sec).withColumn(
        "elapsed", F.col("offset_sec") * MICROS_PER_SECOND + 0.5
    )
    points = materialize(union_by_name(pass_samples, grid))
    filled_df = with_running_columns(
        points,
        PASS_KEY,
        ["elapsed"],
        F.floor(F.col("elapsed") / (SECONDS_PER_HOUR * MICROS_PER_SECOND)),
        latest={f"held_{name}": F.col(name) for name in sensor_cols},
        tasks=join_width(points),
    )
    return filled_df.filter(F.col("offset_sec").isNotNull()).select(
        *PASS_KEY,
        "offset_sec",
        *[F.col(f"held_{name}").alias(name) for name in sensor_cols],
    )


def _build_time_grid(passes_df: DataFrame, step_sec: int) -> DataFrame:
    """Build a time grid per pass, spreading the large grid of a pass left open across tasks."""
    last_tick = integer_divide(
        F.col("end_time") - F.col("start_time"), interval_seconds(step_sec)
    )
    ticks = repeat_rows(passes_df, last_tick + 1, "tick")
    return ticks.select(*PASS_KEY, (F.col("tick") * step_sec).alias("offset_sec"))


def compute_golden_deviation(
    readings: DataFrame, logs: DataFrame, num_phases: int = 10
) -> DataFrame:
    """Compute each trace's deviation from its step's golden trace (the median value per phase)."""
    start = F.col("start_time")
    end = F.col("end_time")
    completed_phases = integer_divide(
        (F.col("reading_time") - start) * num_phases, end - start
    )
    phase = F.least(completed_phases, F.lit(num_phases - 1))
    phase_readings = materialize(
        join_readings_to_passes(
            filter_valid_readings(readings), passes(logs).filter(start < end)
        ).select(*TRACE_KEY, phase.alias("phase"), "sensor_value")
    )
    phase_key = ["step_id", "sensor_name", "phase"]
    golden_traces = materialize(
        aggregate_with_quantiles(
            phase_readings, phase_key, {"golden": ("sensor_value", 0.5)}
        )
    )
    deviation = F.col("sensor_value") - F.col("golden")
    return (
        phase_readings.join(golden_traces, phase_key)
        .groupBy(*TRACE_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            F.sqrt(F.avg(deviation * deviation)).alias("rms_deviation"),
            F.max(F.abs(deviation)).alias("max_deviation"),
        )
    )
