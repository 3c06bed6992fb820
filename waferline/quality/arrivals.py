"""Feed completeness and lateness checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions.clock import (
    SECONDS_PER_DAY,
    date_of,
    date_sequence,
    start_of_day,
    interval_seconds,
)
from waferline.functions.numbers import false_if_null
from waferline.operators.joins import drop_null_rows, union_by_name
from waferline.sources.layout import FEEDS, SENSOR, WAFER

# How long after the end of a day the daily run waits for its sensor feed.
SENSOR_WAIT_SEC = 1800

ARRIVAL_TIME_COLUMNS = [f"{feed.kind}_at" for feed in FEEDS]


def arrival_times(deliveries: DataFrame) -> DataFrame:
    """Return each feed's first non-empty delivery time per site and day. Supports streaming."""
    delivered_at = F.when(F.col("file_text") != "", F.col("delivered_at"))
    return deliveries.groupBy("site_id", "dt").agg(
        *[
            F.min(F.when(feed.matches_own_day(), delivered_at)).alias(name)
            for feed, name in zip(FEEDS, ARRIVAL_TIME_COLUMNS, strict=True)
        ]
    )


def ready_at() -> Column:
    """Return the latest arrival time of the three feeds, or null if any is missing."""
    times = F.array(*ARRIVAL_TIME_COLUMNS)
    return F.when(F.forall(times, lambda time: time.isNotNull()), F.array_max(times))


def feed_completeness(
    deliveries: DataFrame, sensor_wait_sec: int = SENSOR_WAIT_SEC
) -> DataFrame:
    """Return feed status for each day in a site's date range, including days with no deliveries."""
    calendar = (
        deliveries.groupBy("site_id")
        .agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
        .select("site_id", F.explode(date_sequence("first", "last")).alias("dt"))
    )
    is_on_time = F.col("sensor_at") <= start_of_day("dt") + interval_seconds(
        SECONDS_PER_DAY + sensor_wait_sec
    )
    return calendar.join(arrival_times(deliveries), ["site_id", "dt"], "left").select(
        "site_id",
        "dt",
        *[
            F.col(f"{feed.kind}_at").isNotNull().alias(f"has_{feed.kind}")
            for feed in FEEDS
        ],
        ready_at().isNotNull().alias("ready"),
        ready_at().alias("ready_at"),
        (~false_if_null(is_on_time)).alias("sensor_timed_out"),
    )


def lateness_distribution(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each feed's distribution of days from event to arrival, to size the lookback window.

    Rows are aggregated by delay first, so the cumulative share is computed over few rows.
    """
    feeds = [(SENSOR, readings, "reading_time"), (WAFER, logs, "end_time")]
    delays = [
        df.select(F.lit(feed.name), F.datediff("dt", date_of(time_column))).toDF(
            "feed", "days_late"
        )
        for feed, df, time_column in feeds
    ]
    row_count_sum = F.sum("row_count")
    feed_window = Window.partitionBy("feed")
    return (
        drop_null_rows(union_by_name(*delays), "days_late")
        .groupBy("feed", "days_late")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "arrived_share",
            row_count_sum.over(feed_window.orderBy("days_late"))
            / row_count_sum.over(feed_window),
        )
    )
