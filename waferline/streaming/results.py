"""Streaming yield metrics that are updated when a wafer's result changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions.ranking import first_row_by, latest_first, nulls_last
from waferline.operators.days import distinct_days
from waferline.operators.joins import union_by_name
from waferline.operators.results import REASON_COLUMN, YIELD_COLUMN, valid_results
from waferline.schemas import BIGINT, DATE, DOUBLE, TEXT, struct
from waferline.scratch import materialized
from waferline.sources.batched import UpsertTable, near
from waferline.streaming.job import StreamJob

WAFER_RESULTS_SCHEMA = struct(
    wafer_id=TEXT, dt=DATE, final_yield_percentage=DOUBLE, failure_reason_code=TEXT
)
YIELD_METRICS_SCHEMA = struct(
    dt=DATE,
    failure_reason_code=TEXT,
    wafer_count=BIGINT,
    avg_yield=DOUBLE,
    min_yield=DOUBLE,
)


def get_lowest_results(results: DataFrame) -> DataFrame:
    """Return each wafer's lowest-yield result, breaking ties by latest date, then reason code."""
    lowest = first_row_by(
        ["dt", YIELD_COLUMN, REASON_COLUMN],
        YIELD_COLUMN,
        latest_first("dt"),
        nulls_last(REASON_COLUMN),
    )
    return (
        results.groupBy("wafer_id")
        .agg(lowest.alias("lowest"))
        .select("wafer_id", "lowest.*")
    )


class YieldDashboard(StreamJob):
    """Maintains wafer count, mean yield and minimum yield per date and failure reason.

    Each wafer is counted once, using its lowest result. A retest can move a wafer to another date,
    so both the old and new dates are recomputed. Apart from those dates, only stored rows with
    wafer IDs close to those in the micro-batch are read.
    """

    inputs = ("yield_results",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.wafers = UpsertTable(
            spark, f"{root}/wafers", WAFER_RESULTS_SCHEMA, ["wafer_id", "dt"]
        )
        self.table = UpsertTable(
            spark, f"{root}/figures", YIELD_METRICS_SCHEMA, ["dt", REASON_COLUMN]
        )

    def prepare(self, results: DataFrame) -> DataFrame:
        return valid_results(results)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, get_lowest_results(batch_df)) as incoming:
            wafer_ids = incoming.select("wafer_id")
            existing = self.wafers.read(
                batch_id, matching=wafer_ids, where=near(wafer_ids, "wafer_id")
            )
            self.wafers.upsert(
                get_lowest_results(union_by_name(existing, incoming)),
                batch_id,
                replacing=existing,
            )
            date_filter = F.col("dt").isin(distinct_days(existing, incoming))
        metrics = (
            self.wafers.read(batch_id + 1, where=date_filter)
            .groupBy("dt", REASON_COLUMN)
            .agg(
                F.count("*").alias("wafer_count"),
                F.avg(YIELD_COLUMN).alias("avg_yield"),
                F.min(YIELD_COLUMN).alias("min_yield"),
            )
        )
        stale_metrics = self.table.read(batch_id, where=date_filter)
        self.table.upsert(metrics, batch_id, replacing=stale_metrics)

    def result(self) -> DataFrame:
        return self.table.read()
