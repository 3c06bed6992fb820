"""Queries that apply the core transformations to a directory of history tables."""

from pyspark.sql import DataFrame, SparkSession

from waferline.functions import naming, text
from waferline.operators import measurements, pilot, results, steps
from waferline.scratch import resolve_output_dir
from waferline.sources.tables import table


def flatten_process_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged process step."""
    return steps.flatten_steps(table(spark, data_dir, "wafer_logs"), "dt")


def explode_process_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged process step, with its batch and its position in the flow."""
    exploded = steps.explode_flow(table(spark, data_dir, "wafer_logs"))
    return exploded.select("wafer_id", "batch_id", "dt", "flow_position", "step.*")


def interval_join_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the step running at that time for the same wafer, tool and day."""
    joined = measurements.join_readings_to_steps(
        *_load_readings_and_steps(spark, data_dir)
    )
    step_columns = [
        "dt",
        "wafer_id",
        "equipment_id",
        "step_id",
        "step_name",
        "start_time",
    ]
    return joined.select(*step_columns, "reading_time", "sensor_name", "sensor_value")


def sensor_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean, min, max and standard deviation per day, wafer, step and tool."""
    return measurements.step_statistics(*_load_readings_and_steps(spark, data_dir))


def fact_process_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged step with statistics for the three main sensors."""
    return measurements.process_measurements(*_load_readings_and_steps(spark, data_dir))


def pivot_sensor_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot all sensors in the data into a wide table, write it, and profile its columns."""
    path = resolve_output_dir(spark, output, "wide")
    wide = measurements.pivot_all_sensors(*_load_readings_and_steps(spark, data_dir))
    wide.write.parquet(path, mode="overwrite")
    written = spark.read.schema(wide.schema).parquet(path)
    return measurements.profile_columns(written, ["dt", *measurements.STEP_KEY])


def final_wafer_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each wafer's final result from its yield snapshots."""
    return results.select_final_results(table(spark, data_dir, "yield_results"))


def step_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pilot step's start and end time, assuming steps run back to back."""
    return pilot.step_timeline(table(spark, data_dir, "pilot_steps")).select(
        "record_id",
        "batch_id",
        "wafer_id",
        "step_id",
        "duration_sec",
        "start_time",
        "end_time",
    )


def running_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pilot wafer's remaining yield and failure reason after every step."""
    return pilot.running_yield(table(spark, data_dir, "pilot_steps")).select(
        "record_id",
        "batch_no",
        "slot_no",
        "step_id",
        "yield_after",
        "failure_reason_code",
    )


def unpivot_sensor_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the pilot line's wide samples into typed readings in long format."""
    return pilot.unpivot_samples(table(spark, data_dir, "pilot_samples"))


def build_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch id and wafer id for every pilot wafer."""
    wafers = table(spark, data_dir, "pilot_steps").select(*pilot.WAFER).distinct()
    return wafers.withColumns(
        {"batch_id": naming.batch_id(), "wafer_id": naming.wafer_id()}
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pilot sample's raw `sample_time` and its parsed timestamp."""
    samples = table(spark, data_dir, "pilot_samples").select(
        *pilot.WAFER, "sample_time"
    )
    return samples.withColumn("reading_time", text.parse_timestamp("sample_time"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pilot sample's raw `day_label` and its parsed date."""
    samples = table(spark, data_dir, "pilot_samples").select(*pilot.WAFER, "day_label")
    return samples.withColumn("dt", text.parse_date("day_label"))


def _load_readings_and_steps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "sensor_readings"), flatten_process_steps(
        spark, data_dir
    )
