"""Wafer runs and alerts derived from streaming readings, before the wafer logs arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waferline.fab import (
    POWER_DROP_THRESHOLD,
    PRESSURE,
    RF_POWER,
    PRESSURE_SPIKE_THRESHOLD,
)
from waferline.functions.clock import date_of, interval_seconds, time_bin
from waferline.functions.numbers import finite_or_null
from waferline.operators.days import distinct_days
from waferline.operators.intervals import merge_intervals
from waferline.operators.joins import join_aggregates, drop_null_rows, union_by_name
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.readings import filter_valid_readings, value_for_sensor
from waferline.schemas import BIGINT, DATE, DOUBLE, TEXT, TIME, struct
from waferline.scratch import materialized
from waferline.sources.batched import AppendTable, UpsertTable
from waferline.streaming.job import StreamJob

RUNS_SCHEMA = struct(
    wafer_id=TEXT,
    equipment_id=TEXT,
    start_time=TIME,
    end_time=TIME,
    reading_count=BIGINT,
    peak_pressure=DOUBLE,
    end_date=DATE,
)
ALERT_KEY_SCHEMA = struct(wafer_id=TEXT, equipment_id=TEXT, alert_date=DATE)
ABNORMAL_READINGS_SCHEMA = struct(
    *ALERT_KEY_SCHEMA, reading_time=TIME, pressure=DOUBLE, power=DOUBLE
)
ALERTS_SCHEMA = struct(
    *ALERT_KEY_SCHEMA,
    alert_time=TIME,
    moment_count=BIGINT,
    peak_pressure=DOUBLE,
    min_power=DOUBLE,
)


class WaferRuns(StreamJob):
    """Sessionizes readings into runs per wafer and tool, allowing gaps of up to `max_gap_sec`.

    Readings in a time bin of that width always belong to the same run, so each micro-batch is
    pre-aggregated to one interval per bin before sorting. A late interval can connect two stored
    runs, in which case the merged run replaces both.
    """

    def __init__(self, spark: SparkSession, root: str, max_gap_sec: int = 120):
        super().__init__(spark, root)
        self.max_gap_sec = max_gap_sec
        self.table = UpsertTable(
            spark, f"{root}/runs", RUNS_SCHEMA, ["start_time", *WAFER_TOOL_KEY]
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return drop_null_rows(readings, *WAFER_TOOL_KEY, "reading_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        period = time_bin("reading_time", self.max_gap_sec).alias("period")
        binned = batch_df.groupBy(*WAFER_TOOL_KEY, period).agg(
            F.min("reading_time").alias("start_time"),
            F.max("reading_time").alias("end_time"),
            F.count("*").alias("reading_count"),
            F.max(finite_or_null(value_for_sensor(PRESSURE))).alias("peak_pressure"),
        )
        with materialized(self.spark, binned) as intervals:
            candidate_runs = self._reachable_runs(intervals, batch_id)
            merged_runs = merge_intervals(
                union_by_name(candidate_runs, intervals),
                WAFER_TOOL_KEY,
                F.sum("reading_count").alias("reading_count"),
                F.max("peak_pressure").alias("peak_pressure"),
                gap_sec=self.max_gap_sec,
            )
            dated_runs = merged_runs.withColumn("end_date", date_of("end_time"))
            self.table.upsert(dated_runs, batch_id, replacing=candidate_runs)

    def _reachable_runs(self, intervals: DataFrame, batch_id: int) -> DataFrame:
        """Return stored runs for the same wafers and tools that may merge with `intervals`."""
        cutoff_date = intervals.agg(
            date_of(F.min("start_time") - interval_seconds(self.max_gap_sec))
        ).first()[0]
        is_recent = F.col("end_date") >= F.lit(cutoff_date)
        return self.table.read(batch_id, intervals.select(*WAFER_TOOL_KEY), is_recent)

    def result(self) -> DataFrame:
        runs = self.table.read().drop("end_date")
        return runs.withColumnsRenamed(
            {"start_time": "first_time", "end_time": "last_time"}
        )


class SpikeAlerts(StreamJob):
    """Raises one alert per wafer, tool and day when high pressure and low power repeatedly coincide.

    Pressure and power readings for the same timestamp may arrive in different micro-batches, so
    abnormal readings are persisted. Normal readings are discarded.
    """

    def __init__(self, spark: SparkSession, root: str, min_occurrences: int = 3):
        super().__init__(spark, root)
        self.min_moments = min_occurrences
        self.symptoms = AppendTable(
            spark, f"{root}/symptoms", ABNORMAL_READINGS_SCHEMA, order=["alert_date"]
        )
        self.table = UpsertTable(
            spark, f"{root}/alerts", ALERTS_SCHEMA, ALERT_KEY_SCHEMA.names
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return (
            drop_null_rows(
                filter_valid_readings(readings, [PRESSURE, RF_POWER]),
                "wafer_id",
                "reading_time",
            )
            .withColumns(
                {
                    "pressure": value_for_sensor(PRESSURE),
                    "power": value_for_sensor(RF_POWER),
                }
            )
            .filter(
                (F.col("pressure") > PRESSURE_SPIKE_THRESHOLD)
                | (F.col("power") < POWER_DROP_THRESHOLD)
            )
            .withColumn("alert_date", date_of("reading_time"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ALERT_KEY_SCHEMA.names
        affected_keys = (
            self.symptoms.append(batch_df, batch_id).select(*key_cols).distinct()
        )
        date_filter = F.col("alert_date").isin(
            distinct_days(affected_keys, day="alert_date")
        )
        readings_by_time = (
            join_aggregates(
                self.symptoms.read(batch_id + 1).filter(date_filter),
                affected_keys,
                key_cols,
                "left_semi",
            )
            .groupBy(*key_cols, "reading_time")
            .agg(F.max("pressure").alias("pressure"), F.min("power").alias("power"))
        )
        self.table.upsert(
            self._alerts(drop_null_rows(readings_by_time, "pressure", "power")),
            batch_id,
        )

    def _alerts(self, faults: DataFrame) -> DataFrame:
        """Build an alert for each key with at least `self.min_moments` faults.

        Spark also applies the rank filter before the shuffle, which limits the rows shuffled per key.
        """
        key_cols = ALERT_KEY_SCHEMA.names
        fault_rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("reading_time")
        )
        alert_times = faults.select(
            *key_cols, F.col("reading_time").alias("alert_time"), fault_rank.alias("no")
        ).filter(F.col("no") == self.min_moments)
        fault_stats = faults.groupBy(*key_cols).agg(
            F.count("*").alias("moment_count"),
            F.max("pressure").alias("peak_pressure"),
            F.min("power").alias("min_power"),
        )
        return alert_times.join(fault_stats, key_cols)

    def result(self) -> DataFrame:
        return self.table.read()
