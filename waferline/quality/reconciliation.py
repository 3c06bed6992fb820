"""Reconcile the sensor, wafer log and yield feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.numbers import any_of
from waferline.operators import intervals
from waferline.operators.joins import join_aggregates, drop_null_rows, union_by_name
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.steps import flatten_steps


def match_outcomes(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Count all readings per day, tool and daily job outcome (matched, or the reason for no match)."""
    steps = drop_null_rows(flatten_steps(logs, "dt"), *WAFER_TOOL_KEY)
    wafer_tool_pairs = steps.select(
        *WAFER_TOOL_KEY, F.lit(True).alias("was_on_tool")
    ).distinct()
    logged_wafers = logs.select("wafer_id", F.lit(True).alias("has_log")).distinct()
    coverage = join_aggregates(
        _step_coverage(readings, steps), wafer_tool_pairs, WAFER_TOOL_KEY
    )
    coverage = join_aggregates(coverage, logged_wafers, ["wafer_id"])
    outcome = (
        F.when(F.col("lacks_key"), "missing_key")
        .when(F.col("same_day"), "matched")
        .when(F.col("same_day").isNotNull(), "other_day")
        .when(F.col("was_on_tool"), "outside_step")
        .when(F.col("has_log"), "other_tool")
        .otherwise("no_log")
    )
    return coverage.groupBy("dt", "equipment_id", outcome.alias("outcome")).agg(
        F.sum("readings").alias("reading_count"),
        F.count("wafer_id").alias("wafer_count"),
    )


def _step_coverage(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Count readings per day, wafer, tool and `same_day`, which is null if no step covers them.

    Overlapping steps are merged first, so a timestamp matches at most one interval per log date.
    """
    step_intervals = steps.select(
        *WAFER_TOOL_KEY, "start_time", "end_time", F.col("dt").alias("logged")
    )
    merged_intervals = intervals.merge_intervals(
        intervals.bucket_intervals(step_intervals.distinct()),
        [*WAFER_TOOL_KEY, "slot", "logged"],
    )
    reading_counts = intervals.bucket_readings(
        readings.groupBy("dt", *WAFER_TOOL_KEY, "reading_time").agg(
            F.count("*").alias("readings")
        )
    )
    has_null_key = any_of(
        *[F.col(name).isNull() for name in (*WAFER_TOOL_KEY, "reading_time")]
    )
    return (
        intervals.join_bucketed(
            reading_counts, merged_intervals, WAFER_TOOL_KEY, "left"
        )
        .groupBy(*reading_counts.columns)
        .agg(F.max(F.col("logged") == F.col("dt")).alias("same_day"))
        .groupBy("dt", *WAFER_TOOL_KEY, "same_day", has_null_key.alias("lacks_key"))
        .agg(F.sum("readings").alias("readings"))
    )


def reconcile_wafers(
    readings: DataFrame, logs: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each wafer's row count per feed and whether the three feeds are consistent."""
    feeds = {"reading_rows": readings, "log_rows": logs, "yield_rows": results}
    count_columns = list(feeds)

    def tag_feed_rows(name: str) -> DataFrame:
        id_columns = [
            column
            for column in ("wafer_id", "batch_id")
            if column in feeds[name].columns
        ]
        return feeds[name].select(*id_columns, "dt", F.lit(1).alias(name))

    status = (
        F.when(F.least(*count_columns) == 0, "incomplete")
        .when(F.col("batch_count") > 1, "conflict")
        .when(F.greatest("log_rows", "yield_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        drop_null_rows(union_by_name(*map(tag_feed_rows, feeds)), "wafer_id")
        .groupBy("wafer_id")
        .agg(
            *[F.count(name).alias(name) for name in count_columns],
            F.count_distinct("batch_id").alias("batch_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("status", status)
    )
