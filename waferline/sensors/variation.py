"""Sensor variance decomposition per step: between tools, days and passes, and within a pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions import moments
from waferline.functions.clock import date_of
from waferline.operators.readings import filter_valid_readings, join_readings_to_passes
from waferline.operators.steps import PASS_KEY, passes

STEP_SENSOR_KEY = ["step_id", "sensor_name"]
# Rollup levels, from passes upward. Maps each level's variance column to the next level's keys.
VARIANCE_LEVELS = {
    "within_pass_variance": ["equipment_id", "start_date"],
    "within_day_variance": ["equipment_id"],
    "within_tool_variance": [],
}


def decompose_variance(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute total, within-tool, within-day and within-pass variance per step and sensor.

    Readings are aggregated once, per pass. Higher levels only merge those summary statistics.
    """
    sum_of_squares = moments.zero_if_constant(
        F.col("squares"), F.col("min_value"), F.col("max_value")
    )
    summaries = (
        join_readings_to_passes(filter_valid_readings(readings, None), passes(logs))
        .groupBy(*PASS_KEY, "sensor_name")
        .agg(*moments.summary_aggregates("sensor_value"))
        .withColumns({"squares": sum_of_squares, "start_date": date_of("start_time")})
    )
    within_cols: list[str] = []
    for name, keys in VARIANCE_LEVELS.items():
        within_cols.insert(0, name)
        summaries = (
            summaries.withColumn(name, F.col("squares"))
            .groupBy(*STEP_SENSOR_KEY, *keys)
            .agg(
                *moments.merge_summary_aggregates(),
                *[F.sum(column).alias(column) for column in within_cols]
            )
            .withColumn("squares", F.greatest("squares", name))
        )
    squares_cols = {
        "total_variance": "squares",
        **dict(zip(within_cols, within_cols, strict=True)),
    }
    variances = [
        (F.col(column) / F.col("reading_count")).alias(name)
        for name, column in squares_cols.items()
    ]
    return summaries.select(*STEP_SENSOR_KEY, "reading_count", *variances)
