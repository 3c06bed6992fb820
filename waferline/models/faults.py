"""Multivariate fault detection on the three main sensors using Hotelling's T-squared."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import NO_FAILURE, SENSOR_COLUMNS
from waferline.functions.numbers import EPSILON, false_if_null
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.operators.readings import (
    per_sensor_aggregates,
    filter_valid_readings,
    join_readings_to_passes,
)
from waferline.operators.results import REASON_COLUMN
from waferline.operators.steps import PASS_KEY, passes
from waferline.scratch import materialize

# Gives a 0.1% false alarm rate on normal passes (chi-squared with three degrees of freedom).
FAULT_SCORE_THRESHOLD = 16.27

_FEATURE_COLUMNS = list(SENSOR_COLUMNS.values())


def fault_scores(readings: DataFrame, logs: DataFrame, results: DataFrame) -> DataFrame:
    """Score each pass by its squared Mahalanobis distance from the baseline for its step.

    The baseline consists of the passes of wafers with no test failures.
    """
    means = (
        join_readings_to_passes(filter_valid_readings(readings), passes(logs))
        .groupBy(*PASS_KEY)
        .agg(*per_sensor_aggregates(F.avg))
    )
    baseline_flags = results.groupBy("wafer_id").agg(
        F.every(F.col(REASON_COLUMN).eqNullSafe(NO_FAILURE)).alias("is_baseline")
    )
    features = materialize(
        join_aggregates(
            drop_null_rows(means, *_FEATURE_COLUMNS), baseline_flags, ["wafer_id"]
        ).fillna(False)
    )
    baseline_stats = (
        features.filter("is_baseline")
        .groupBy("step_id")
        .agg(
            F.count("*").alias("baseline_size"),
            *[F.avg(column).alias(f"mean_{column}") for column in _FEATURE_COLUMNS],
            *[
                F.stddev_samp(column).alias(f"spread_{column}")
                for column in _FEATURE_COLUMNS
            ],
            *[
                F.covar_samp(a, b).alias(f"{a}_with_{b}")
                for a, b in combinations(_FEATURE_COLUMNS, 2)
            ],
        )
    )
    return (
        join_aggregates(features, baseline_stats, ["step_id"])
        .select(*PASS_KEY, "is_baseline", _mahalanobis().alias("score"))
        .withColumn("is_fault", false_if_null(F.col("score") > FAULT_SCORE_THRESHOLD))
    )


def _mahalanobis(min_baseline_size: int = 10) -> Column:
    """Compute the squared Mahalanobis distance from z-scores.

    Uses the closed-form inverse of the 3 x 3 correlation matrix.
    """
    stddev = {column: F.col(f"spread_{column}") for column in _FEATURE_COLUMNS}
    x, y, z = (
        F.try_divide(F.col(column) - F.col(f"mean_{column}"), stddev[column])
        for column in _FEATURE_COLUMNS
    )
    xy, xz, yz = (
        F.try_divide(f"{a}_with_{b}", stddev[a] * stddev[b])
        for a, b in combinations(_FEATURE_COLUMNS, 2)
    )
    determinant = 1 + 2 * xy * xz * yz - xy**2 - xz**2 - yz**2
    squared_terms = x**2 * (1 - yz**2) + y**2 * (1 - xz**2) + z**2 * (1 - xy**2)
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    has_valid_baseline = (
        (F.col("baseline_size") >= min_baseline_size)
        & (F.least(*stddev.values()) ** 2 >= EPSILON)
        & (determinant >= EPSILON)
    )
    return F.when(has_valid_baseline, (squared_terms + 2 * cross_terms) / determinant)
