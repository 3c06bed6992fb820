"""Streaming ingestion of sensor files into a deduplicated readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions.clock import date_of
from waferline.operators.days import distinct_days
from waferline.operators.joins import drop_null_rows, union_by_name
from waferline.operators.partitioning import in_ranges
from waferline.schemas import DATE, SENSOR_FEED, SENSOR_READINGS, struct
from waferline.session import run_concurrently
from waferline.sources.batched import AppendTable
from waferline.sources.delivered_csv import parse_records_by_position
from waferline.sources.layout import SENSOR
from waferline.streaming.job import StreamJob, follow_texts

DATED_READINGS_SCHEMA = struct(*SENSOR_FEED, reading_date=DATE)


class SensorIngest(StreamJob):
    """Ingests readings, deduplicating each micro-batch against only its own date partitions."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = AppendTable(
            spark, f"{root}/readings", DATED_READINGS_SCHEMA, "reading_date"
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine", SENSOR_READINGS)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.withColumn("reading_date", date_of("reading_time"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                batch_df.filter(F.col("reading_time").isNull()), batch_id
            ),
            lambda: self.table.append(self._unseen(batch_df, batch_id), batch_id),
        )

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_dates = distinct_days(batch_df, day="reading_date")
        existing = self.table.read(before=batch_id).filter(
            F.col("reading_date").isin(batch_dates)
        )
        combined = union_by_name(
            existing.withColumn("stored", F.lit(1)),
            drop_null_rows(batch_df, "reading_time"),
        )
        return (
            in_ranges(
                combined.select(*DATED_READINGS_SCHEMA.names, "stored"),
                *SENSOR_FEED.names,
            )
            .groupBy(*DATED_READINGS_SCHEMA.names)
            .agg(F.count("stored").alias("stored"))
            .filter(F.col("stored") == 0)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LakeIngest(SensorIngest):
    """Ingests sensor CSV files from anywhere under a raw data lake directory.

    Malformed records get a null `reading_time`, which routes them to the quarantine table.
    """

    def sources(self, input_dir: str, files_per_batch: int) -> list[DataFrame]:
        raw_files = follow_texts(
            self.spark, input_dir, f"{SENSOR.name}_*.csv", files_per_batch
        )
        date_str = F.regexp_extract("file", r"_(\d{8})\.csv$", 1)
        dated_files = raw_files.select(
            F.try_to_date(date_str, "yyyyMMdd").alias("dt"), "file_text"
        )
        reading_time = F.when(~F.col("is_bad"), F.col("reading_time"))
        records = parse_records_by_position(dated_files, SENSOR.schema).withColumn(
            "reading_time", reading_time
        )
        return [records.select(*SENSOR_READINGS.names)]
