"""Weighted and mergeable statistics for pre-aggregating before a join or merging across batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.functions.numbers import ColumnOrName, to_column
from waferline.schemas import BIGINT, DOUBLE, struct

# `squares` is the sum of squared deviations from the mean.
SUMMARY = struct(
    reading_count=BIGINT,
    avg_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    squares=DOUBLE,
)


def weighted_count(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum the weights of rows where `value` is not null."""
    return F.sum(F.when(to_column(value).isNotNull(), to_column(weight)).otherwise(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    return F.try_divide(
        F.sum(to_column(value) * to_column(weight)), weighted_count(value, weight)
    )


def weighted_comoment(x: ColumnOrName, y: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum weight * (x - mean x) * (y - mean y). `x` and `y` must be null in the same rows.

    Uses Spark's online covariance aggregates for numerical stability. Raw sums of squares would
    suffer catastrophic cancellation for a sensor with a large mean and a small variance.
    """
    x = to_column(x)
    y = to_column(y)
    weight = to_column(weight)
    return F.count(x) * (
        F.covar_pop(weight * x, y) - weighted_mean(x, weight) * F.covar_pop(weight, y)
    )


def sample_stddev(sum_squared_deviations: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    count = to_column(count)
    return F.when(
        count > 1,
        F.sqrt(F.greatest(to_column(sum_squared_deviations), F.lit(0.0)) / (count - 1)),
    )


def zero_if_constant(
    dispersion: Column, min_value: Column, max_value: Column
) -> Column:
    """Zero out dispersion for constant values, as merging aggregates can leave rounding error."""
    return F.when(dispersion.isNotNull() & (min_value == max_value), 0.0).otherwise(
        dispersion
    )


def summary_aggregates(value: ColumnOrName) -> list[Column]:
    """Return aggregate expressions that compute the `SUMMARY` columns for `value`."""
    return [
        F.count(value).alias("reading_count"),
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.var_pop(value) * F.count(value)).alias("squares"),
    ]


def merge_summary_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial `SUMMARY` rows into one summary."""
    between_group_squares = weighted_comoment("avg_value", "avg_value", "reading_count")
    min_value = F.min("min_value")
    max_value = F.max("max_value")
    return [
        F.sum("reading_count").alias("reading_count"),
        weighted_mean("avg_value", "reading_count").alias("avg_value"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        zero_if_constant(
            F.sum("squares") + between_group_squares, min_value, max_value
        ).alias("squares"),
    ]
