"""Single-pass approximate aggregations over the full sensor history, using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import drop_null_rows
from waferline.operators.readings import TOOL_SENSOR_KEY, filter_valid_readings
from waferline.operators.running import aggregate_trailing_days

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def estimate_quantiles(readings: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per tool and sensor."""
    estimates = F.percentile_approx(
        "sensor_value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_valid_readings(readings, None)
        .groupBy(*TOOL_SENSOR_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_distinct_wafers(
    readings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate daily and trailing 7-day distinct wafers per tool from daily HyperLogLog sketches.

    The standard error at 14 bits is 0.8 percent. Readings are pre-aggregated per wafer, which is
    much cheaper than updating the sketch for every reading.
    """
    daily_sketches = (
        drop_null_rows(readings, "equipment_id", "wafer_id")
        .groupBy("equipment_id", "dt", "wafer_id")
        .count()
        .groupBy("equipment_id", "dt")
        .agg(
            F.sum("count").alias("readings"),
            F.hll_sketch_agg("wafer_id", precision_bits).alias("wafers"),
        )
    )
    is_current_day = F.col("age") == 0
    return aggregate_trailing_days(
        daily_sketches,
        ["equipment_id"],
        7,
        F.max(F.when(is_current_day, F.col("readings"))).alias("reading_count"),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("wafers"))).alias(
            "wafers_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("wafers")).alias("wafers_7d"),
    )
