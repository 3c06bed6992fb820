"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's distinct values in one task. Clamping values to a bracket
around the quantile preserves the quantile while leaving few distinct values to collect. Large
groups are therefore narrowed with mergeable sketches first; the sketches only select the bracket
and do not affect the result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions.numbers import clamp
from waferline.operators.joins import join_aggregates
from waferline.scratch import materialize

# Maximum number of values per group that a single task holds in memory.
GROUP_LIMIT = 500_000

# Each pass splits the bracket into this many equal-frequency slices and keeps three. With a sketch
# error of a quarter slice at each end, fewer than four slices' worth of values remain.
_SLICES = 1000
_PERCENTILE_ACCURACY = 4 * _SLICES
_SHRINK_FACTOR = _SLICES / 4


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    *aggregates: Column,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute `groupBy(keys).agg(*aggregates)` plus exact, linearly interpolated quantiles.

    `quantiles` maps each output name to a (column, fraction) pair; values must be finite or null.
    Group sizes are counted eagerly, so materialize `df` first if it is expensive to compute.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = materialize(group_sizes.filter(F.col("_size") > group_limit))
    max_group_size = large_groups.agg(F.max("_size")).first()[0]

    bracketed, quantile_exprs = df, []
    for name, (source_column, fraction) in quantiles.items():
        value = F.col(source_column).cast("double")
        if max_group_size:
            brackets = large_groups.select(
                *keys, _bracket(F.lit(-math.inf), F.lit(math.inf))
            )
            for _ in range(
                math.ceil(math.log(max_group_size / group_limit, _SHRINK_FACTOR))
            ):
                brackets = materialize(
                    _narrow_brackets(df, keys, value, fraction, brackets)
                )
            bracketed = join_aggregates(
                bracketed, brackets.withColumnRenamed("_bracket", f"_{name}"), keys
            )
            value = clamp(value, F.col(f"_{name}.low"), F.col(f"_{name}.high"))
        quantile_exprs.append(F.percentile(value, fraction).alias(name))
    return bracketed.groupBy(*keys).agg(*aggregates, *quantile_exprs)


def _bracket(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high")).alias("_bracket")


def _narrow_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fraction: float,
    brackets: DataFrame,
) -> DataFrame:
    """Narrow each bracket to the slice containing the quantile and its two adjacent slices."""
    low = F.col("_bracket.low")
    high = F.col("_bracket.high")
    is_inside = (value > low) & (value < high)
    slice_fractions = F.expr(
        f"array({', '.join(f'{i / _SLICES}D' for i in range(_SLICES + 1))})"
    )
    bracket_stats = (
        join_aggregates(df, brackets, keys, "inner")
        .groupBy(*keys, "_bracket")
        .agg(
            (fraction * (F.count(value) - 1) - F.count_if(value <= low)).alias(
                "_position"
            ),
            F.count_if(is_inside).alias("_inside"),
            F.percentile_approx(
                F.when(is_inside, value), slice_fractions, _PERCENTILE_ACCURACY
            ).alias("_edges"),
        )
    )
    inside_count = F.col("_inside")
    slice_index = F.when(
        inside_count > _PERCENTILE_ACCURACY,
        F.floor(F.col("_position") / inside_count * _SLICES),
    )
    new_low = F.when(
        slice_index >= 1,
        F.get("_edges", F.least(slice_index - 1, F.lit(_SLICES)).cast("int")),
    )
    new_high = F.when(
        slice_index + 2 <= _SLICES,
        F.get("_edges", F.greatest(slice_index + 2, F.lit(0)).cast("int")),
    )
    return bracket_stats.select(
        *keys, _bracket(F.coalesce(new_low, low), F.coalesce(new_high, high))
    )
