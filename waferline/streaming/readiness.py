"""Mark each site and date as ready for processing once all three feeds have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.operators.days import distinct_days
from waferline.operators.joins import drop_null_rows, union_by_name
from waferline.quality.arrivals import ARRIVAL_TIME_COLUMNS, arrival_times, ready_at
from waferline.schemas import DATE, TEXT, TIME, struct
from waferline.scratch import materialized
from waferline.sources.batched import AppendTable, UpsertTable
from waferline.streaming.job import StreamJob

SITE_DAY_SCHEMA = struct(site_id=TEXT, dt=DATE)
ARRIVALS_SCHEMA = struct(*SITE_DAY_SCHEMA, **dict.fromkeys(ARRIVAL_TIME_COLUMNS, TIME))


class FeedReadiness(StreamJob):
    """Tracks feed arrival times in a table, reading only the dates in each micro-batch.

    One row is appended to `releases` when a site's day first becomes complete, so schedulers
    should consume that table. Out-of-order deliveries only correct the day's arrival times.
    """

    inputs = ("feed_files",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.releases = AppendTable(spark, f"{root}/releases", SITE_DAY_SCHEMA)
        self.table = UpsertTable(
            spark, f"{root}/arrivals", ARRIVALS_SCHEMA, ["dt", "site_id"]
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, arrival_times(batch_df)) as incoming:
            date_filter = F.col("dt").isin(distinct_days(incoming))
            existing = self.table.read(
                batch_id, incoming.select(*SITE_DAY_SCHEMA.names), date_filter
            )
            earliest_arrivals = [
                F.min(name).alias(name) for name in ARRIVAL_TIME_COLUMNS
            ]
            merged = (
                union_by_name(existing, incoming)
                .groupBy(*SITE_DAY_SCHEMA.names)
                .agg(*earliest_arrivals)
            )
            ready_days = _get_ready_days(self.table.upsert(merged, batch_id))
            self.releases.append(
                ready_days.join(
                    _get_ready_days(existing), SITE_DAY_SCHEMA.names, "left_anti"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return _get_ready_days(self.table.read())


def _get_ready_days(arrivals: DataFrame) -> DataFrame:
    return drop_null_rows(arrivals, *ARRIVAL_TIME_COLUMNS).withColumn(
        "ready_at", ready_at()
    )
