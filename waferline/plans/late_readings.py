"""Incrementally update step statistics with late-arriving readings and logs.

The daily job joins a reading only to logs of the same run date. This job joins across run dates.
It stores both feeds, and after each batch recomputes only the affected (wafer, tool, calendar day)
keys. Their daily summaries are then merged, so even a wafer that is on a tool every day never
needs a full rescan of its readings. Every table is sorted by wafer, and a batch reads only the
ranges of wafer ids that it contains.

Deduplication happens during recomputation, not on write, so replaying a batch or restarting an
interrupted one never double-counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions import moments
from waferline.functions.clock import date_of, start_of_day
from waferline.operators.days import distinct_days
from waferline.operators.intervals import (
    repartition_by_bucket,
    join_bucketed,
    bucket_intervals,
)
from waferline.operators.joins import join_aggregates, drop_null_rows, union_by_name
from waferline.operators.measurements import STEP_KEY, WAFER_TOOL_KEY
from waferline.operators.readings import filter_valid_readings
from waferline.operators.steps import PASS_KEY, PASS_SCHEMA, extract_valid_steps
from waferline.schemas import BIGINT, DATE, INT, SENSOR_FEED, TEXT, struct
from waferline.scratch import materialized
from waferline.session import run_concurrently
from waferline.sources.batched import AppendTable, UpsertTable, near

STEP_SENSOR_KEY = [*STEP_KEY, "sensor_name"]
WAFER_TOOL_DAY_KEY = [*WAFER_TOOL_KEY, "reading_date"]
WAFER_KEY = ["wafer_id"]
STATISTICS_SCHEMA = struct(
    *struct(wafer_id=TEXT, step_id=INT, equipment_id=TEXT, sensor_name=TEXT),
    *moments.SUMMARY,
    late_count=BIGINT,
)


class IncrementalStepStatistics:
    """Persisted statistics per wafer, step, tool and sensor, including late-arriving data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        readings_schema = struct(*SENSOR_FEED, arrived=DATE, reading_date=DATE)
        daily_schema = struct(*STATISTICS_SCHEMA, reading_date=DATE)
        passes_schema = struct(*PASS_SCHEMA, logged=DATE)
        self.readings = AppendTable(
            spark, f"{root}/readings", readings_schema, "reading_date", WAFER_KEY
        )
        self.passes = AppendTable(
            spark, f"{root}/passes", passes_schema, order=[*WAFER_KEY, "end_time"]
        )
        self.daily = UpsertTable(
            spark, f"{root}/daily", daily_schema, [*STEP_SENSOR_KEY, "reading_date"]
        )
        self.table = UpsertTable(
            spark, f"{root}/statistics", STATISTICS_SCHEMA, STEP_SENSOR_KEY
        )

    def merge(self, readings: DataFrame, logs: DataFrame) -> None:
        with_dates = readings.withColumns(
            {"arrived": F.col("dt"), "reading_date": date_of("reading_time")}
        )
        new_readings, new_passes = run_concurrently(
            self.spark,
            lambda: self.readings.append(
                drop_null_rows(
                    filter_valid_readings(with_dates, None), *WAFER_TOOL_DAY_KEY
                )
            ),
            lambda: self.passes.append(
                extract_valid_steps(logs, "dt").withColumnRenamed("dt", "logged")
            ),
        )
        with materialized(
            self.spark, self._touched_visits(new_readings, new_passes)
        ) as affected_keys:
            wafer_filter = near(affected_keys, "wafer_id")
            updated_daily = self.daily.upsert(
                self._summarise(affected_keys, wafer_filter)
            )
        self.table.upsert(
            self.daily.read(
                matching=updated_daily.select(*STEP_SENSOR_KEY), where=wafer_filter
            )
            .groupBy(*STEP_SENSOR_KEY)
            .agg(
                *moments.merge_summary_aggregates(),
                F.sum("late_count").alias("late_count"),
            )
        )

    def result(self) -> DataFrame:
        stddev = moments.sample_stddev("squares", "reading_count").alias("stddev_value")
        return self.table.read().select(
            *STEP_SENSOR_KEY,
            "reading_count",
            "late_count",
            "avg_value",
            "max_value",
            stddev,
        )

    def _touched_visits(self, readings: DataFrame, passes: DataFrame) -> DataFrame:
        passes_by_day = _explode_by_day(passes, self.readings.partition_days())
        return union_by_name(
            readings.select(*WAFER_TOOL_DAY_KEY),
            passes_by_day.select(*WAFER_TOOL_DAY_KEY),
        ).distinct()

    def _summarise(self, affected_keys: DataFrame, wafer_filter: Column) -> DataFrame:
        days = distinct_days(affected_keys, day="reading_date")
        readings = self.readings.read().filter(
            F.col("reading_date").isin(days) & wafer_filter
        )
        min_end_time = start_of_day(F.lit(min(days, default=None)).cast("date"))
        passes = (
            _explode_by_day(
                self.passes.read().filter(
                    wafer_filter & (F.col("end_time") >= min_end_time)
                ),
                days,
            )
            .groupBy(*PASS_KEY, "reading_date")
            .agg(F.min("logged").alias("logged"))
        )
        affected_passes = bucket_intervals(
            join_aggregates(passes, affected_keys, WAFER_TOOL_DAY_KEY, "left_semi")
        )
        matched = join_bucketed(
            repartition_by_bucket(readings, WAFER_TOOL_DAY_KEY),
            affected_passes,
            WAFER_TOOL_DAY_KEY,
        )
        return (
            matched.groupBy(
                *STEP_SENSOR_KEY, "reading_date", "slot", "reading_time", "sensor_value"
            )
            .agg((F.min("arrived") > F.min("logged")).alias("is_late"))
            .groupBy(*STEP_SENSOR_KEY, "reading_date")
            .agg(
                *moments.summary_aggregates("sensor_value"),
                F.count_if("is_late").alias("late_count"),
            )
        )


def _explode_by_day(passes: DataFrame, days: list[date]) -> DataFrame:
    """Explode passes into one row per day, limited to `days` to bound fan-out from long passes."""
    start_date = date_of("start_time")
    end_date = date_of("end_time")
    overlapping_days = F.filter(
        F.lit(days).cast("array<date>"), lambda day: day.between(start_date, end_date)
    )
    pass_days = F.when(start_date == end_date, F.array(start_date)).otherwise(
        overlapping_days
    )
    exploded = passes.withColumn("reading_date", F.explode(pass_days))
    return exploded.filter(F.col("reading_date").isin(days))
