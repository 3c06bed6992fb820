"""Date helpers for partition pruning and splitting a backfill into batches."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import union_by_name


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def distinct_days(*dfs: DataFrame, day: str = "dt") -> list[date]:
    """Return the sorted, distinct non-null dates in `day`. One row per date is safe to collect."""
    days_df = union_by_name(*[df.select(day) for df in dfs]).dropna().distinct()
    return sorted(row[0] for row in days_df.collect())


def day_batch_filters(*dfs: DataFrame, batches: int, day: str = "dt") -> list[Column]:
    """Return predicates that split the input dates into at most `batches` consecutive ranges."""
    days = distinct_days(*dfs, day=day)
    batch_size = max(1, math.ceil(len(days) / batches))
    day_batches = (
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    )
    return [F.col(day).between(batch[0], batch[-1]) for batch in day_batches]
