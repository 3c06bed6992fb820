"""Maintain the current yield per wafer by upserting new results and retests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions.ranking import first_row_by, latest_first, nulls_last
from waferline.operators.joins import union_by_name
from waferline.operators.results import REASON_COLUMN, YIELD_COLUMN, valid_results
from waferline.schemas import DATE, DOUBLE, YIELD_FEED, struct
from waferline.sources.batched import UpsertTable, near

SCHEMA = struct(*YIELD_FEED, first_dt=DATE, last_dt=DATE, first_yield=DOUBLE)


class CurrentYield:
    """Table of each wafer's current result, defined as the lowest yield on its latest day.

    Existing and incoming rows are ranked by the same rule, so merges are idempotent and days may
    arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertTable(spark, root, SCHEMA, ["wafer_id"])

    def merge(self, results: DataFrame) -> None:
        incoming = valid_results(results).withColumns(
            {
                "first_dt": F.col("dt"),
                "last_dt": F.col("dt"),
                "first_yield": F.col(YIELD_COLUMN),
            }
        )
        wafer_ids = incoming.select("wafer_id")
        existing = self.table.read(
            matching=wafer_ids, where=near(wafer_ids, "wafer_id")
        )
        current_result = first_row_by(
            ["batch_id", YIELD_COLUMN, REASON_COLUMN, "last_dt"],
            latest_first("last_dt"),
            YIELD_COLUMN,
            nulls_last(REASON_COLUMN),
            nulls_last("batch_id"),
        )
        first_result = F.min(F.struct("first_dt", "first_yield"))
        self.table.upsert(
            union_by_name(existing, incoming)
            .groupBy("wafer_id")
            .agg(current_result.alias("current"), first_result.alias("first"))
            .select("wafer_id", "current.*", "first.*")
        )

    def result(self) -> DataFrame:
        return self.table.read()
