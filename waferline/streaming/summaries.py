"""Persisted sensor statistics, updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waferline.functions import moments
from waferline.operators.days import distinct_days
from waferline.schemas import struct
from waferline.scratch import materialized
from waferline.sources.batched import UpsertTable


class SummaryTable(UpsertTable):
    """Stores one `moments.SUMMARY` per key. Merges prune reads by the key's date column, `day`."""

    def __init__(self, spark: SparkSession, root: str, key: StructType, day: str):
        date_first_keys = sorted(key.names, key=lambda name: name != day)
        super().__init__(spark, root, struct(*key, *moments.SUMMARY), date_first_keys)
        self.spark = spark
        self.day = day

    def add(self, readings: DataFrame, batch_id: int) -> None:
        summaries = readings.groupBy(*self.keys).agg(
            *moments.summary_aggregates("sensor_value")
        )
        with materialized(self.spark, summaries) as incoming:
            date_filter = F.col(self.day).isin(distinct_days(incoming, day=self.day))
            combined = self.with_current(incoming, batch_id, date_filter)
            merged = combined.groupBy(*self.keys).agg(
                *moments.merge_summary_aggregates()
            )
            self.upsert(merged, batch_id)
