"""Scans and exports over a directory of history tables.

Jobs that write data create their own subdirectory in `output`, which defaults to the shared
working directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions import text
from waferline.operators import pilot
from waferline.operators.joins import align_columns, union_by_name
from waferline.schemas import DIM_EQUIPMENT, DIMENSIONS, TEXT, struct
from waferline.scratch import materialize, resolve_output_dir
from waferline.sources import delivered_csv, layout
from waferline.sources.layout import SENSOR, WAFER, YIELD, Feed, Layout, RawZone
from waferline.sources.tables import spread, table, tables


def scan_sensor_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse delivered sensor files into typed readings and quarantine bad records."""
    records = delivered_csv.parse_records_by_position(
        _read_feed_files(spark, data_dir, SENSOR), SENSOR.schema
    )
    bad_records = records.filter("is_bad").select(
        "delivery_id", "dt", "line_no", "line"
    )
    bad_records.write.parquet(
        resolve_output_dir(spark, output, "quarantine"), mode="overwrite"
    )
    return delivered_csv.skip_bad_records(records)


def scan_yield_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered yield files into typed results, using each file's own header."""
    records = delivered_csv.parse_records_by_header(
        _read_feed_files(spark, data_dir, YIELD), YIELD.schema
    )
    return delivered_csv.skip_bad_records(records)


def scan_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered dimension files into typed records, flagging the bad ones."""
    deliveries = table(spark, data_dir, "feed_files").drop(
        "site_id", "dt", "delivered_at"
    )
    dimension_dfs = [
        delivered_csv.parse_records_by_position(
            deliveries.filter(F.col("file_name") == f"{name}.csv"), schema
        )
        for name, schema in DIMENSIONS.items()
    ]
    return union_by_name(*dimension_dfs).drop("line")


def route_lake_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's path in its site's lake and whether it may overwrite a file there."""
    return table(spark, data_dir, "feed_files").select(
        "delivery_id",
        "site_id",
        layout.lake_key().alias("lake_key"),
        layout.is_dimension_file().alias("may_replace"),
    )


def format_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each delivery's run date and arrival time using the feed file formats."""
    return table(spark, data_dir, "feed_files").select(
        "delivery_id",
        text.compact_date("dt").alias("file_date"),
        text.format_timestamp("delivered_at").alias("delivered_text"),
    )


def align_columns_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align equipment updates to the equipment dimension schema."""
    return align_columns(table(spark, data_dir, "equipment_updates"), DIM_EQUIPMENT)


def _read_feed_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    deliveries = table(spark, data_dir, "feed_files").filter(feed.matches_any_day())
    return spread(deliveries.select("delivery_id", "dt", "file_text"), "delivery_id")
