"""Sensor data retention: keep recent raw readings and roll up older ones into hourly summaries.

    raw/batch-<id>/dt=<day>   a run date's readings, visible once their batch is marked complete
    summary                   one row per tool, sensor and hour, with the run dates that it includes

A summary's aggregates and its run dates are written in the same batch. After an interruption at
any point, the job can tell which days are already rolled up, so no reading is lost or
double-counted.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from waferline.functions import moments
from waferline.functions.clock import SECONDS_PER_HOUR, date_of, floor_time
from waferline.functions.numbers import finite_or_null
from waferline.operators.days import distinct_days
from waferline.operators.joins import union_by_name
from waferline.schemas import BIGINT, DATE, SENSOR_READINGS, TEXT, TIME, struct
from waferline.scratch import materialized
from waferline.sources import files
from waferline.sources.batched import UpsertTable
from waferline.sources.tables import create_empty_df

RETENTION_DAYS = 7

HOUR_KEY_SCHEMA = struct(
    reading_date=DATE, hour_start=TIME, equipment_id=TEXT, sensor_name=TEXT
)
HOURLY_SCHEMA = struct(
    *HOUR_KEY_SCHEMA,
    *moments.SUMMARY,
    row_count=BIGINT,
    dts=ArrayType(DATE),
    last_dt=DATE,
)


class SensorHistory:
    """A sensor store that expires run dates at least `kept_days` days older than the latest.

    The job deletes only files written during the current run. An expired partition from an earlier
    run is summarised and no longer read, but stays on disk, and `expire` returns its path.
    """

    def __init__(self, spark: SparkSession, root: str, kept_days: int = RETENTION_DAYS):
        if kept_days < 1:
            raise ValueError("At least the latest day must be kept")
        self.spark = spark
        self.kept_days = kept_days
        self._raw_root = f"{root}/raw"
        self._own = files.DirectoryManager(spark)
        self._summary = UpsertTable(
            spark, f"{root}/summary", HOURLY_SCHEMA, HOUR_KEY_SCHEMA.names
        )

    def store(self, readings: DataFrame) -> None:
        """Append complete run-date partitions, skipping any already stored or summarised."""
        days = set(distinct_days(readings))
        new_days = days - self._raw_days().keys() - self._summarised(days)
        if new_days:
            new_readings = readings.filter(F.col("dt").isin(*new_days)).select(
                *SENSOR_READINGS.names
            )
            writer = new_readings.hint("rebalance", "dt").write.partitionBy("dt")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(self._own.make(self._raw_root, "batch"), mode="append")

    def expire(self) -> list[str]:
        """Summarise and delete expired partitions; return the paths that could not be deleted."""
        partitions = self._raw_days()
        latest_day = max(partitions, default=None)
        expired_days = {
            day for day in partitions if (latest_day - day).days >= self.kept_days
        }
        if pending_days := expired_days - self._summarised(expired_days):
            self._merge(self._scan({day: partitions[day] for day in pending_days}))
        undeleted_paths = [
            partitions[day]
            for day in sorted(expired_days)
            if not self._own.discard(partitions[day])
        ]
        active_dirs = {
            _batch_dir(partitions[day]) for day in partitions.keys() - expired_days
        }
        for expired_dir in {
            _batch_dir(partitions[day]) for day in expired_days
        } - active_dirs:
            self._own.discard(expired_dir)
        return undeleted_paths

    def readings(self) -> DataFrame:
        """Return the raw readings for the retained days."""
        partitions = self._raw_days()
        return self._scan(
            {
                day: partitions[day]
                for day in partitions.keys() - self._summarised(partitions)
            }
        )

    def result(self) -> DataFrame:
        """Return hourly statistics for expired (tier `summary`) and retained (`raw`) readings."""
        tiers = {
            "summary": self._summary.read(),
            "raw": _aggregate_hourly(self.readings()),
        }
        stddev = moments.sample_stddev("squares", "reading_count")
        stddev = moments.zero_if_constant(
            stddev, F.col("min_value"), F.col("max_value")
        )
        combined = union_by_name(
            *[df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()]
        )
        return combined.select(
            "tier",
            "equipment_id",
            "sensor_name",
            "hour_start",
            "row_count",
            F.col("reading_count").alias("value_count"),
            "avg_value",
            "min_value",
            "max_value",
            stddev.alias("stddev_value"),
        )

    def _merge(self, readings: DataFrame) -> None:
        """Merge readings, including late ones, into hourly summaries; read only affected dates."""
        with materialized(self.spark, _aggregate_hourly(readings)) as incoming:
            reading_date = F.col("reading_date")
            date_filter = reading_date.isNull() | reading_date.isin(
                distinct_days(incoming, day="reading_date")
            )
            existing = self._summary.read(
                matching=incoming.select(*HOUR_KEY_SCHEMA.names), where=date_filter
            )
            merged = (
                union_by_name(incoming, existing)
                .groupBy(*HOUR_KEY_SCHEMA.names)
                .agg(
                    *moments.merge_summary_aggregates(),
                    F.sum("row_count").alias("row_count"),
                    F.flatten(F.collect_list("dts")).alias("dts"),
                    F.max("last_dt").alias("last_dt"),
                )
            )
            self._summary.upsert(merged)

    def _summarised(self, days: Collection[date]) -> set[date]:
        if not days:
            return set()
        recent = self._summary.read(where=F.col("last_dt") >= min(days))
        return set(days).intersection(
            distinct_days(recent.select(F.explode("dts").alias("dt")))
        )

    def _raw_days(self) -> dict[date, str]:
        success_markers = files.glob_paths(
            self.spark, f"{self._raw_root}/batch-*/_SUCCESS"
        )
        committed_dirs = set(map(_batch_dir, success_markers))
        return {
            date.fromisoformat(partition_dir.rpartition("=")[2]): partition_dir
            for partition_dir in files.glob_paths(
                self.spark, f"{self._raw_root}/batch-*/dt=*"
            )
            if _batch_dir(partition_dir) in committed_dirs
        }

    def _scan(self, partitions: dict[date, str]) -> DataFrame:
        reader = self.spark.read.schema(SENSOR_READINGS)
        daily_readings = [
            reader.parquet(path).withColumn("dt", F.lit(day))
            for day, path in partitions.items()
        ]
        return union_by_name(
            create_empty_df(self.spark, SENSOR_READINGS), *daily_readings
        )


def _batch_dir(path: str) -> str:
    return path.rpartition("/")[0]


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    time_columns = {
        "reading_date": date_of("reading_time"),
        "hour_start": floor_time("reading_time", SECONDS_PER_HOUR),
    }
    return (
        readings.withColumns(time_columns)
        .groupBy(*HOUR_KEY_SCHEMA.names)
        .agg(
            *moments.summary_aggregates(finite_or_null("sensor_value")),
            F.count("*").alias("row_count"),
            F.collect_set("dt").alias("dts"),
            F.max("dt").alias("last_dt"),
        )
    )
