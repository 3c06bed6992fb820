"""Helpers for reading the fab's Parquet history tables and creating small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferline import schemas

TABLES = {
    "sensor_readings": schemas.SENSOR_READINGS,
    "wafer_logs": schemas.WAFER_LOGS,
    "yield_results": schemas.YIELD_RESULTS,
    "dim_equipment": schemas.DIM_EQUIPMENT,
    "dim_process_steps": schemas.DIM_PROCESS_STEPS,
    "equipment_updates": schemas.EQUIPMENT_UPDATES,
    "feed_files": schemas.FEED_FILES,
    "pilot_steps": schemas.PILOT_STEPS,
    "pilot_samples": schemas.PILOT_SAMPLES,
}
FEED_TABLES = ("sensor_readings", "wafer_logs", "yield_results")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan would otherwise leave most cores idle.

    A few megabytes of Parquet produce one task but can hold a lot of text to parse or write. Large
    tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can detect and prune from a plan."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
