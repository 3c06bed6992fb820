"""Compare each tool's sensor distributions with those of other tools of the same type.

Results are exact without sorting all readings. The first pass counts readings per value bin, which
gives both empirical CDFs at the bin edges. Most bins can then be pruned because they contain no
median and the CDF difference within them cannot exceed the maximum across all edges. The second
pass evaluates the individual values in the remaining candidate bins.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions.numbers import any_of, clamp, integer_divide
from waferline.operators.joins import drop_null_rows
from waferline.operators.readings import (
    TOOL_SENSOR_KEY,
    band_offset,
    filter_valid_readings,
)
from waferline.operators.running import with_running_columns
from waferline.scratch import materialize

PEER_GROUP_KEY = ["tool_type", "sensor_name"]
TOOL_KEY = [*TOOL_SENSOR_KEY, "tool_type"]
SIDES = ("own", "peer")

# Bin width grows with the offset from the nominal value. These two limits keep each sensor below
# 300,000 bins; out-of-range values are clamped into the outermost bins.
_MAX_OFFSET = 5000
_MAX_RESOLUTION = 16_384


def compare_tools_to_peers(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Compute exact medians and the Kolmogorov-Smirnov distance between each tool and its peers."""
    tool_types = drop_null_rows(equipment, "tool_type").select(
        "equipment_id", "tool_type"
    )
    binned_readings = (
        filter_valid_readings(readings)
        .join(tool_types, "equipment_id")
        .withColumn("bin", _bin_index(readings.count()))
    )
    candidate_bins = materialize(
        _select_candidate_bins(
            _compute_cumulative_counts(
                materialize(binned_readings.groupBy(*TOOL_KEY, "bin").count())
            )
        )
    )
    own_cumulative, peer_cumulative = (
        F.col(f"{side}_below") + F.col(f"{side}_in_bin") for side in SIDES
    )
    return (
        _count_within_bins(binned_readings, candidate_bins)
        .join(candidate_bins, [*TOOL_KEY, "bin"])
        .groupBy(*TOOL_KEY)
        .agg(
            F.max("own_total").alias("reading_count"),
            F.max("peer_total").alias("peer_count"),
            _median(own_cumulative, "own").alias("median_value"),
            _median(peer_cumulative, "peer").alias("peer_median"),
            F.max(
                F.greatest(
                    F.abs(_cdf_difference(own_cumulative, peer_cumulative)),
                    "edge_distance",
                )
            ).alias("ks_distance"),
        )
    )


def _bin_index(reading_count: int) -> Column:
    """Return the log-scale bin index of each reading.

    The CDFs of matched tools differ by about 1 / sqrt(n), so only finer bins can be pruned.
    """
    resolution = min(math.isqrt(reading_count) // 4 + 1, _MAX_RESOLUTION)
    offset = clamp(band_offset(), -_MAX_OFFSET, _MAX_OFFSET)
    return F.floor(F.signum(offset) * F.log1p(F.abs(offset)) * resolution)


def _compute_cumulative_counts(bin_counts: DataFrame) -> DataFrame:
    """Compute own and peer totals and cumulative counts at bin edges, per tool and peer group bin."""
    pooled = bin_counts.groupBy(*PEER_GROUP_KEY, "bin").agg(
        F.sum("count").alias("pooled")
    )
    grid = pooled.join(bin_counts.select(*TOOL_KEY).distinct(), PEER_GROUP_KEY).join(
        bin_counts, [*TOOL_KEY, "bin"], "left"
    )
    own_count = F.zeroifnull("count")
    tool_window = Window.partitionBy(*TOOL_KEY)
    columns = {}
    for side, count in zip(
        SIDES, (own_count, F.col("pooled") - own_count), strict=True
    ):
        columns[f"{side}_upto"] = F.sum(count).over(tool_window.orderBy("bin"))
        columns[f"{side}_below"] = columns[f"{side}_upto"] - count
        columns[f"{side}_total"] = F.sum(count).over(tool_window)
    return grid.withColumns(columns).drop("pooled", "count")


def _select_candidate_bins(cumulative_counts: DataFrame) -> DataFrame:
    own_below, peer_below = (F.col(f"{side}_below") for side in SIDES)
    own_upto, peer_upto = (F.col(f"{side}_upto") for side in SIDES)
    max_edge_distance = F.max(F.abs(_cdf_difference(own_upto, peer_upto))).over(
        Window.partitionBy(*TOOL_KEY)
    )
    distance_upper_bound = F.greatest(
        _cdf_difference(own_upto, peer_below), -_cdf_difference(own_below, peer_upto)
    )
    contains_median = [
        rank.between(F.col(f"{side}_below") + 1, F.col(f"{side}_upto"))
        for side in SIDES
        for rank in _median_ranks(side)
    ]
    return cumulative_counts.withColumn("edge_distance", max_edge_distance).filter(
        any_of(distance_upper_bound > F.col("edge_distance"), *contains_median)
    )


def _count_within_bins(
    binned_readings: DataFrame, candidate_bins: DataFrame
) -> DataFrame:
    """Compute own and peer cumulative counts at each distinct value within each candidate bin."""
    value_counts = (
        binned_readings.join(candidate_bins, [*PEER_GROUP_KEY, "bin"], "left_semi")
        .groupBy(
            *PEER_GROUP_KEY,
            "bin",
            "sensor_value",
            F.col("equipment_id").alias("source"),
        )
        .count()
    )
    is_own = F.col("source") == F.col("equipment_id")
    counts_by_side = (
        value_counts.join(candidate_bins, [*PEER_GROUP_KEY, "bin"])
        .groupBy(*TOOL_KEY, "bin", "sensor_value")
        .agg(
            F.sum(F.when(is_own, F.col("count"))).alias("own"),
            F.sum(F.when(~is_own, F.col("count"))).alias("peer"),
        )
    )
    totals = {f"{side}_in_bin": F.col(side) for side in SIDES}
    return with_running_columns(
        counts_by_side, [*TOOL_KEY, "bin"], ["sensor_value"], totals=totals
    )


def _cdf_difference(own_cumulative: Column, peer_cumulative: Column) -> Column:
    """Return the tool's empirical CDF minus that of its peers, or null if it has no peers."""
    return own_cumulative / F.col("own_total") - F.try_divide(
        peer_cumulative, "peer_total"
    )


def _median_ranks(side: str) -> list[Column]:
    return [integer_divide(F.col(f"{side}_total") + offset, 2) for offset in (1, 2)]


def _median(cumulative_count: Column, side: str) -> Column:
    value = F.col("sensor_value")
    lower, upper = (
        F.min(F.when(cumulative_count >= rank, value)) for rank in _median_ranks(side)
    )
    return (lower + upper) / 2
