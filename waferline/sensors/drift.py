"""Drift and change point detection on each tool's hourly sensor medians.

Spark aggregates the readings to one median per hour. Each series then has at most 8,784 points a
year regardless of input size, and its sequential processing runs in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import NOMINAL, TOLERANCE
from waferline.functions.numbers import EPSILON, lookup_by_sensor
from waferline.operators.quantiles import aggregate_with_quantiles
from waferline.operators.readings import TOOL_SENSOR_KEY, filter_valid_readings
from waferline.schemas import BIGINT, DOUBLE, TEXT, TIME, struct

_SEGMENT_SCHEMA = struct(
    equipment_id=TEXT,
    sensor_name=TEXT,
    first_hour=TIME,
    last_hour=TIME,
    hour_count=BIGINT,
    level=DOUBLE,
)


def compute_hourly_medians(readings: DataFrame) -> DataFrame:
    """Compute the exact median per tool and main sensor for each clock hour that has readings."""
    return aggregate_with_quantiles(
        filter_valid_readings(readings).withColumn(
            "hour_start", F.window("reading_time", "1 hour")["start"]
        ),
        [*TOOL_SENSOR_KEY, "hour_start"],
        {"median_value": ("sensor_value", 0.5)},
        F.count("*").alias("reading_count"),
    )


def detect_drift(
    readings: DataFrame, alpha: float = 0.2, alarm_threshold: float = 0.5
) -> DataFrame:
    """Detect drift using an EWMA of the hourly medians, seeded with the nominal value.

    An hour is flagged when the EWMA deviates from nominal by more than `alarm_threshold` times
    the sensor's tolerance.
    """

    def compute_ewma(key: tuple[str, str], pdf: pd.DataFrame) -> pd.DataFrame:
        _, sensor = key
        pdf = pdf.sort_values("hour_start")
        seeded = pd.Series([NOMINAL[sensor], *pdf["median_value"]])
        return pdf.assign(
            smoothed=seeded.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
        )

    medians = compute_hourly_medians(readings)
    schema = struct(*medians.schema, smoothed=DOUBLE)
    smoothed = medians.groupBy(*TOOL_SENSOR_KEY).applyInPandas(compute_ewma, schema)
    drift = F.abs(F.col("smoothed") - lookup_by_sensor(NOMINAL))
    return smoothed.withColumn(
        "is_alarm", drift > alarm_threshold * lookup_by_sensor(TOLERANCE) + EPSILON
    )


def detect_change_points(
    readings: DataFrame, min_shift: float = 0.25, min_hours: int = 6
) -> DataFrame:
    """Split each series into stable segments by binary segmentation.

    A segment is split where the mean shifts by more than `min_shift` times the sensor's tolerance.
    """

    def segment_series(key: tuple[str, str], pdf: pd.DataFrame) -> pd.DataFrame:
        _, sensor = key
        pdf = pdf.sort_values("hour_start")
        hours = pdf["hour_start"].to_numpy()
        medians = pdf["median_value"].to_numpy()
        return pd.DataFrame(
            (*key, hours[start], hours[end - 1], end - start, medians[start:end].mean())
            for start, end in _find_stable_segments(
                medians, min_shift * TOLERANCE[sensor], min_hours
            )
        )

    return (
        compute_hourly_medians(readings)
        .groupBy(*TOOL_SENSOR_KEY)
        .applyInPandas(segment_series, _SEGMENT_SCHEMA)
    )


def _find_stable_segments(
    values: np.ndarray, min_shift: float, min_size: int
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if end - start >= 2 * min_size:
            split = start + _find_best_split(values[start:end], min_size)
            if (
                abs(values[start:split].mean() - values[split:end].mean())
                > min_shift + EPSILON
            ):
                pending += [(split, end), (start, split)]
                continue
        yield start, end


def _find_best_split(values: np.ndarray, min_size: int) -> int:
    """Return the split index that minimizes the sum of squared errors, the earliest on ties."""
    count = len(values)
    splits = np.arange(min_size, count - min_size + 1)
    left_sums = np.cumsum(values - values.mean())[splits - 1]
    gains = left_sums**2 * count / (splits * (count - splits))
    return int(splits[np.argmax(gains >= gains.max() - EPSILON)])
