"""A deduplicated archive of the sensor history, partitioned by reading date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.clock import date_of
from waferline.operators.partitioning import in_ranges
from waferline.schemas import SENSOR_FEED


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, adding the reading date, first delivery date and occurrence count."""
    return (
        readings.groupBy(*SENSOR_FEED.names)
        .agg(F.min("dt").alias("first_dt"), F.count("*").alias("copies"))
        .select(
            *SENSOR_FEED.names,
            date_of("reading_time").alias("reading_date"),
            "first_dt",
            "copies"
        )
    )


def compact_readings(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the archive at `path` with evenly sized files per `reading_date`, and return it."""
    archive = deduplicate_readings(in_ranges(readings, *SENSOR_FEED.names))
    writer = archive.write.partitionBy("reading_date")
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return (
        readings.sparkSession.read.schema(archive.schema)
        .parquet(path)
        .select(*archive.columns)
    )
