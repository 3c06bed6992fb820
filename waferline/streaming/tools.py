"""Streaming tool monitoring: latest sensor values and five-minute window statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions.clock import date_of
from waferline.functions.ranking import first_row_by, latest_first, nulls_last
from waferline.operators.joins import drop_null_rows
from waferline.operators.readings import TOOL_SENSOR_KEY, filter_valid_readings
from waferline.schemas import DATE, DOUBLE, TEXT, TIME, struct
from waferline.scratch import materialized
from waferline.sources.batched import UpsertTable
from waferline.streaming.job import StreamJob
from waferline.streaming.summaries import SummaryTable

WINDOW_KEY_SCHEMA = struct(
    equipment_id=TEXT, sensor_name=TEXT, window_start=TIME, window_date=DATE
)
STATUS_SCHEMA = struct(
    equipment_id=TEXT,
    sensor_name=TEXT,
    tool_type=TEXT,
    reading_time=TIME,
    sensor_value=DOUBLE,
    wafer_id=TEXT,
)


class SensorWindows(StreamJob):
    """Computes tumbling-window statistics per tool and sensor. Windows always accept late data."""

    def __init__(
        self, spark: SparkSession, root: str, window_duration: str = "5 minutes"
    ):
        super().__init__(spark, root)
        self.width = window_duration
        self.table = SummaryTable(
            spark, f"{root}/windows", WINDOW_KEY_SCHEMA, "window_date"
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return (
            filter_valid_readings(readings, None)
            .withColumn("window_start", F.window("reading_time", self.width)["start"])
            .withColumn("window_date", date_of("window_start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("window_date", "squares")


class ToolStatus(StreamJob):
    """Tracks the latest value per tool and sensor in Spark's state store."""

    dimensions = ("dim_equipment",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(
            spark, f"{root}/status", STATUS_SCHEMA, TOOL_SENSOR_KEY
        )

    def prepare(self, readings: DataFrame, equipment: DataFrame) -> DataFrame:
        latest_reading = first_row_by(
            ["reading_time", "sensor_value", "wafer_id"],
            latest_first("reading_time"),
            -F.col("sensor_value"),
            nulls_last("wafer_id"),
        )
        return (
            drop_null_rows(filter_valid_readings(readings, None), "reading_time")
            .groupBy(*TOOL_SENSOR_KEY)
            .agg(latest_reading.alias("latest"))
            .select(*TOOL_SENSOR_KEY, "latest.*")
            .join(equipment.select("equipment_id", "tool_type"), "equipment_id", "left")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch_df) as updates:
            self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
