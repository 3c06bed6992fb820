"""Per-pass sensor statistics from the live sensor and wafer-log streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions import moments
from waferline.functions.clock import date_of
from waferline.operators.days import distinct_days
from waferline.operators.joins import drop_null_rows, prefilter_by_keys, union_by_name
from waferline.operators.readings import filter_valid_readings, join_readings_to_passes
from waferline.operators.steps import PASS_KEY, PASS_SCHEMA, extract_valid_steps
from waferline.schemas import DATE, TEXT, struct
from waferline.scratch import materialized
from waferline.session import run_concurrently
from waferline.sources.batched import AppendTable
from waferline.streaming.ingest import DATED_READINGS_SCHEMA
from waferline.streaming.job import StreamJob
from waferline.streaming.summaries import SummaryTable

DATED_PASSES_SCHEMA = struct(*PASS_SCHEMA, start_date=DATE, end_date=DATE)
MEASUREMENT_KEY_SCHEMA = struct(*PASS_SCHEMA, sensor_name=TEXT, start_date=DATE)


class StepMeasurements(StreamJob):
    """Incrementally joins sensor readings to wafer logs, regardless of arrival order.

    Each match is produced in the micro-batch where its second side arrives: new readings are joined
    to all passes, and new passes to previously stored readings. The matches are aggregated and
    merged into the stored statistics.
    """

    inputs = ("sensor_readings", "wafer_logs")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.readings = AppendTable(
            spark, f"{root}/readings", DATED_READINGS_SCHEMA, "reading_date"
        )
        self.passes = AppendTable(
            spark, f"{root}/passes", DATED_PASSES_SCHEMA, order=["start_date"]
        )
        self.table = SummaryTable(
            spark, f"{root}/statistics", MEASUREMENT_KEY_SCHEMA, "start_date"
        )

    def prepare(self, readings: DataFrame, logs: DataFrame) -> DataFrame:
        return union_by_name(
            drop_null_rows(filter_valid_readings(readings, None), "wafer_id"),
            extract_valid_steps(logs),
        ).withColumns(
            {
                "reading_date": date_of("reading_time"),
                "start_date": date_of("start_time"),
                "end_date": date_of("end_time"),
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings, new_passes = run_concurrently(
            self.spark,
            lambda: self.readings.append(
                drop_null_rows(batch_df, "reading_date"), batch_id
            ),
            lambda: self._append_unseen_passes(
                drop_null_rows(batch_df, "start_date"), batch_id
            ),
        )
        self.table.add(self._new_pairs(new_readings, new_passes, batch_id), batch_id)

    def _append_unseen_passes(self, steps: DataFrame, batch_id: int) -> DataFrame:
        with materialized(
            self.spark, steps.select(*DATED_PASSES_SCHEMA.names).distinct()
        ) as incoming:
            date_filter = F.col("start_date").isin(
                distinct_days(incoming, day="start_date")
            )
            existing = self.passes.read(before=batch_id).filter(date_filter)
            return self.passes.append(
                incoming.join(existing, PASS_KEY, "left_anti"), batch_id
            )

    def _new_pairs(
        self, new_readings: DataFrame, new_passes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return new reading-to-pass matches, scanning only the date range of the new rows.

        Stored readings for wafers with no new pass are filtered out before the shuffle.
        """
        reading_date_range, pass_date_range = run_concurrently(
            self.spark,
            new_readings.agg(F.min("reading_date"), F.max("reading_date")).first,
            new_passes.agg(F.min("start_date"), F.max("end_date")).first,
        )
        overlaps_readings = (F.col("end_date") >= reading_date_range[0]) & (
            F.col("start_date") <= reading_date_range[1]
        )
        candidate_passes = self.passes.read().filter(overlaps_readings)
        existing_readings = self.readings.read(batch_id).filter(
            F.col("reading_date").between(*pass_date_range)
        )
        candidate_readings = prefilter_by_keys(
            existing_readings, new_passes.select("wafer_id").distinct()
        )
        return union_by_name(
            join_readings_to_passes(new_readings, candidate_passes),
            join_readings_to_passes(candidate_readings, new_passes),
        )

    def result(self) -> DataFrame:
        stddev = moments.sample_stddev("squares", "reading_count").alias("stddev_value")
        return self.table.read().select(
            *PASS_KEY, "sensor_name", "reading_count", "avg_value", "max_value", stddev
        )
