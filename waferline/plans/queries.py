"""Landing, load and merge jobs over a directory of history tables.

Each job that writes creates its own subdirectory under `output`, which defaults to the shared
working directory.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.operators.days import day_batch_filters
from waferline.operators.joins import union_by_name
from waferline.plans import archive, landing
from waferline.plans.current_yield import CurrentYield
from waferline.plans.equipment_history import EquipmentHistory
from waferline.plans.late_readings import IncrementalStepStatistics
from waferline.plans.retention import RETENTION_DAYS, SensorHistory
from waferline.schemas import DIMENSIONS
from waferline.scratch import resolve_output_dir
from waferline.sources.tables import spread, table, tables
from waferline.sources.warehouse import Warehouse

BACKFILL_BATCHES = 3


def land_raw_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land all deliveries in their sites' raw zones and return the outcome of each."""
    lake_root = resolve_output_dir(spark, output, "lake")
    return landing.land(table(spark, data_dir, "feed_files"), lake_root)


def compact_sensor_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the sensor history as a deduplicated archive, partitioned by reading date."""
    path = resolve_output_dir(spark, output, "archive")
    return archive.compact_readings(table(spark, data_dir, "sensor_readings"), path)


def expire_sensor_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kept_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Backfill a sensor store that retains recent raw readings and rolls up older ones by hour."""
    readings = table(spark, data_dir, "sensor_readings")
    history = SensorHistory(
        spark, resolve_output_dir(spark, output, "sensor_history"), kept_days
    )
    for batch_filter in day_batch_filters(readings, batches=BACKFILL_BATCHES):
        history.store(readings.filter(batch_filter))
        history.expire()
    return history.result()


def merge_wafer_yield(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the table of each wafer's current yield result, in batches of consecutive days."""
    results = table(spark, data_dir, "yield_results")
    current_yield = CurrentYield(
        spark, resolve_output_dir(spark, output, "current_yield")
    )
    for batch_filter in day_batch_filters(results, batches=BACKFILL_BATCHES):
        current_yield.merge(results.filter(batch_filter))
    return current_yield.result()


def merge_equipment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the equipment dimension history from the tool updates, in arrival order."""
    equipment, updates = tables(spark, data_dir, "dim_equipment", "equipment_updates")
    history = EquipmentHistory(spark, resolve_output_dir(spark, output, "equipment"))
    probabilities = [i / BACKFILL_BATCHES for i in range(1, BACKFILL_BATCHES)]
    batch_bounds = [
        -math.inf,
        *updates.approxQuantile("update_id", probabilities, 0.01),
        math.inf,
    ]
    for lower, upper in pairwise(batch_bounds):
        update_id = F.col("update_id")
        history.merge(
            equipment, updates.filter((update_id > lower) & (update_id <= upper))
        )
    return history.result()


def merge_late_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill step statistics, joining readings to logs across run dates."""
    readings, logs = tables(spark, data_dir, "sensor_readings", "wafer_logs")
    statistics = IncrementalStepStatistics(
        spark, resolve_output_dir(spark, output, "repaired")
    )
    for batch_filter in day_batch_filters(readings, logs, batches=BACKFILL_BATCHES):
        statistics.merge(readings.filter(batch_filter), logs.filter(batch_filter))
    return statistics.result()
