"""Control charts and capability indices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import NOMINAL, TOLERANCE
from waferline.functions.clock import SECONDS_PER_HOUR, time_bin, week_start
from waferline.functions.moments import zero_if_constant
from waferline.functions.numbers import EPSILON, false_if_null, lookup_by_sensor
from waferline.operators.joins import drop_null_rows
from waferline.operators.quantiles import aggregate_with_quantiles
from waferline.operators.readings import (
    TOOL_SENSOR_KEY,
    pass_means,
    filter_valid_readings,
)
from waferline.operators.running import with_running_columns
from waferline.operators.steps import passes
from waferline.scratch import materialize

# Median moving range of a stable process, in standard deviations.
MEDIAN_MOVING_RANGE = 0.954

_CHART_ORDER = ["start_time", "end_time", "wafer_id", "step_id"]
_BLOCK_BITS = 16


def build_control_chart(
    readings: DataFrame, logs: DataFrame, num_sigmas: float = 3, run_length: int = 8
) -> DataFrame:
    """Build each tool's control chart of per-pass sensor means; flag outliers and one-sided runs.

    The centre line and sigma are estimated from medians, so faults do not inflate the limits.
    """
    means = materialize(pass_means(readings, passes(logs)))
    value = F.col("avg_value")
    points = materialize(
        with_running_columns(
            means,
            TOOL_SENSOR_KEY,
            _CHART_ORDER,
            time_bin("start_time", SECONDS_PER_HOUR),
            totals={"point_no": F.lit(1)},
            previous={"value_before": value},
        )
    )
    limits = aggregate_with_quantiles(
        points.withColumn("moving_range", F.abs(value - F.col("value_before"))),
        TOOL_SENSOR_KEY,
        {"centre": ("avg_value", 0.5), "usual_range": ("moving_range", 0.5)},
    ).withColumn("sigma", F.col("usual_range") / MEDIAN_MOVING_RANGE)

    sign_changed = ~_deviation_sign(value).eqNullSafe(
        _deviation_sign(F.col("value_before"))
    )
    chart = with_running_columns(
        points.join(materialize(limits), TOOL_SENSOR_KEY),
        TOOL_SENSOR_KEY,
        ["point_no"],
        F.shiftright("point_no", _BLOCK_BITS),
        latest={"run_start": F.when(sign_changed, F.col("point_no"))},
    )
    beyond_limits = (
        F.abs(value - F.col("centre")) > num_sigmas * F.col("sigma") + EPSILON
    )
    in_run = _deviation_sign(value).isNotNull() & (
        F.col("point_no") - F.col("run_start") + 1 >= run_length
    )
    return chart.select(
        *means.columns,
        "centre",
        "sigma",
        false_if_null(beyond_limits).alias("beyond_limits"),
        false_if_null(in_run).alias("in_run"),
    )


def _deviation_sign(value: Column) -> Column:
    """Return 1 above the centre line, -1 below it, and null within `EPSILON` of it."""
    deviation = value - F.col("centre")
    return F.when(F.abs(deviation) > EPSILON, F.signum(deviation))


def compute_process_capability(readings: DataFrame) -> DataFrame:
    """Compute weekly Pp and Ppk per tool and sensor against the sensor's tolerance band."""
    nominal = lookup_by_sensor(NOMINAL)
    tolerance = lookup_by_sensor(TOLERANCE)
    value = F.col("sensor_value")
    sigma = F.col("stddev_value")
    stddev = zero_if_constant(F.stddev_samp(value), F.min(value), F.max(value))
    margin = tolerance - F.abs(F.col("avg_value") - nominal)
    return (
        drop_null_rows(filter_valid_readings(readings), "reading_time")
        .groupBy(*TOOL_SENSOR_KEY, week_start("reading_time").alias("week_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.abs(value - nominal) > tolerance).alias("outside_count"),
            F.avg(value).alias("avg_value"),
            stddev.alias("stddev_value"),
        )
        .withColumn("pp", F.try_divide(tolerance, 3 * sigma))
        .withColumn("ppk", F.try_divide(margin, 3 * sigma))
    )
