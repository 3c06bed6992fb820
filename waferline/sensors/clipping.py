"""Control limits per tool and sensor, computed by iterative sigma clipping.

Readings are first aggregated into a histogram of distinct values, which is far smaller than the
full history because sensor resolution is finite. The retained values always form a contiguous
range, so each iteration is one aggregation over the unconverged histograms to tighten its bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.moments import sample_stddev, weighted_comoment, weighted_mean
from waferline.functions.numbers import EPSILON, false_if_null
from waferline.operators.joins import union_by_name
from waferline.operators.readings import TOOL_SENSOR_KEY, filter_valid_readings
from waferline.scratch import IterationCheckpointer, materialize

CLIP_SIGMAS = 3
MAX_ITERATIONS = 30


def compute_clipped_limits(
    readings: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute the mean and three-sigma limits after iterative three-sigma clipping."""
    histograms = materialize(
        filter_valid_readings(readings)
        .groupBy(*TOOL_SENSOR_KEY, "sensor_value")
        .agg(F.count("*").alias("copies"))
    )
    checkpointer = IterationCheckpointer()
    initial_stats = _compute_clipping_stats(histograms, rounds=0).withColumn(
        "reading_count", F.col("kept_count")
    )
    stats = checkpointer.store(initial_stats)
    for iteration in range(1, max_iterations + 1):
        clip_bounds = stats.filter("has_outlier").select(
            *TOOL_SENSOR_KEY, "reading_count", "low", "high"
        )
        if clip_bounds.isEmpty():
            break
        inliers = histograms.join(clip_bounds, TOOL_SENSOR_KEY).filter(
            "sensor_value BETWEEN low AND high"
        )
        updated_stats = _compute_clipping_stats(
            inliers, "reading_count", rounds=iteration
        )
        stats = checkpointer.store(
            union_by_name(stats.filter("NOT has_outlier"), updated_stats)
        )

    half_width = CLIP_SIGMAS * F.col("spread")
    return stats.select(
        *TOOL_SENSOR_KEY,
        "reading_count",
        "kept_count",
        "rounds",
        "centre",
        (F.col("centre") - half_width).alias("lower_limit"),
        (F.col("centre") + half_width).alias("upper_limit"),
    )


def _compute_clipping_stats(
    histograms: DataFrame, *passthrough_cols: str, rounds: int
) -> DataFrame:
    """Compute each sensor's mean, standard deviation and next clipping bounds (`low`, `high`)."""
    value = F.col("sensor_value")
    centre = F.col("centre")
    stats = histograms.groupBy(*TOOL_SENSOR_KEY, *passthrough_cols).agg(
        F.sum("copies").alias("kept_count"),
        weighted_mean(value, "copies").alias("centre"),
        sample_stddev(weighted_comoment(value, value, "copies"), F.sum("copies")).alias(
            "spread"
        ),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    half_width = CLIP_SIGMAS * F.col("spread") + EPSILON
    max_deviation = F.greatest(centre - F.col("lowest"), F.col("highest") - centre)
    return stats.withColumns(
        {
            "rounds": F.lit(rounds),
            "has_outlier": false_if_null(max_deviation > half_width),
            "low": F.greatest("lowest", centre - half_width),
            "high": F.least("highest", centre + half_width),
        }
    )
