"""Tool utilization and work in progress, computed from running totals of start and end events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions import clock
from waferline.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    date_of,
    date_sequence,
    start_of_day,
    interval_seconds,
)
from waferline.functions.numbers import clamp, integer_divide
from waferline.operators.joins import drop_null_rows
from waferline.operators.running import with_running_columns
from waferline.operators.steps import passes
from waferline.scratch import materialize


def tool_utilization(logs: DataFrame) -> DataFrame:
    """Compute busy time and peak concurrency per tool and day, counting overlapping time once."""
    spanned_dates = date_sequence(date_of("start_time"), date_of("end_time"))
    start_offset, end_offset = (
        clamp(
            clock.micros_between(start_of_day("work_date"), time_col),
            0,
            SECONDS_PER_DAY * MICROS_PER_SECOND,
        )
        for time_col in ("start_time", "end_time")
    )
    daily_intervals = (
        passes(logs)
        .withColumn("work_date", F.explode(spanned_dates))
        .withColumns({"enters": start_offset, "leaves": end_offset})
        .filter(F.col("enters") < F.col("leaves"))
    )
    group_keys = ["equipment_id", "work_date"]
    event_counts = materialize(
        _count_interval_endpoints(
            daily_intervals, group_keys, "enters", "leaves", "moment"
        )
    )
    event_offset = F.col("moment")
    load_delta = F.col("started") - F.col("finished")
    load = F.col("load")
    hour = integer_divide(event_offset, SECONDS_PER_HOUR * MICROS_PER_SECOND)
    timeline = with_running_columns(
        event_counts, group_keys, ["moment"], hour, totals={"load": load_delta}
    )

    # Busy time is the sum of busy-to-idle offsets minus the sum of idle-to-busy offsets.
    busy_sec = (
        F.sum(F.when(load == 0, event_offset).when(load == load_delta, -event_offset))
        / MICROS_PER_SECOND
    )
    return timeline.groupBy(*group_keys).agg(
        F.sum("started").alias("pass_count"),
        busy_sec.alias("busy_sec"),
        (busy_sec / SECONDS_PER_DAY).alias("utilization"),
        F.max(load).alias("peak_passes"),
    )


def work_in_progress(logs: DataFrame) -> DataFrame:
    """Count wafers started, finished and in progress per hour, including hours with no events."""
    intervals = (
        drop_null_rows(logs, "wafer_id")
        .filter(F.col("start_time") <= F.col("end_time"))
        .dropDuplicates(["wafer_id", "start_time", "end_time"])
        .select(
            *[
                clock.floor_time(time_col, SECONDS_PER_HOUR).alias(time_col)
                for time_col in ("start_time", "end_time")
            ]
        )
    )
    event_counts = materialize(
        _count_interval_endpoints(intervals, [], "start_time", "end_time", "hour_start")
    )
    time_range = event_counts.agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    hour_spine = (
        time_range.withColumn(
            "day", F.explode(date_sequence(date_of("first"), date_of("last")))
        )
        .withColumn(
            "second",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.lit(SECONDS_PER_DAY - SECONDS_PER_HOUR),
                    F.lit(SECONDS_PER_HOUR),
                )
            ),
        )
        .withColumn(
            "hour_start", start_of_day("day") + interval_seconds(F.col("second"))
        )
        .filter(F.col("hour_start").between(F.col("first"), F.col("last")))
        .select("hour_start")
    )
    return with_running_columns(
        hour_spine.join(event_counts, "hour_start", "left").fillna(0),
        [],
        ["hour_start"],
        date_of("hour_start"),
        totals={"in_progress": F.col("started") - F.col("finished")},
    )


def _count_interval_endpoints(
    intervals: DataFrame,
    group_keys: list[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Count the intervals `started` and `finished` per group at each event time."""
    is_start = F.col("side") == start_col
    return (
        intervals.unpivot(group_keys, [start_col, end_col], "side", time_col)
        .groupBy(*group_keys, time_col)
        .agg(
            F.count_if(is_start).alias("started"),
            F.count_if(~is_start).alias("finished"),
        )
    )
