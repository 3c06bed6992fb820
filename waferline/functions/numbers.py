"""Validation and arithmetic helpers for numeric columns."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is not NaN or infinite, using a range for Parquet predicate pushdown."""
    return (to_column(value) > float("-inf")) & (to_column(value) < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), to_column(value))


def false_if_null(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(*conditions: Column) -> Column:
    return reduce(operator.or_, conditions)


def all_of(*conditions: Column) -> Column:
    return reduce(operator.and_, conditions)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [low, high]. Null values stay null, and null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division of two integers or two intervals."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def floor_to(value: ColumnOrName, step: float) -> Column:
    """Round `value` down to a multiple of `step`."""
    return F.floor(to_column(value) / step) * step


def bucketize(value: ColumnOrName, edges: Sequence[int]) -> Column:
    """Return the largest bucket edge less than or equal to `value`, or null if there is none."""
    return F.coalesce(
        *[F.when(to_column(value) >= edge, edge) for edge in sorted(edges)[::-1]]
    )


def lookup_by_sensor(values_by_sensor: Mapping[str, float]) -> Column:
    """Look up the value for each row's `sensor_name`, returning null for unmapped sensors."""
    sensor_name = F.col("sensor_name")
    return F.coalesce(
        *[
            F.when(sensor_name == sensor, value)
            for sensor, value in values_by_sensor.items()
        ]
    )
