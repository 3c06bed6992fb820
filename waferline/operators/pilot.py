"""Transform flat pilot line records into the production feed schemas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.fab import ANOMALY_SUFFIX, MAIN_SENSORS, NO_FAILURE
from waferline.functions import naming
from waferline.functions.clock import interval_seconds
from waferline.functions.numbers import finite_or_null, is_finite
from waferline.functions.text import parse_date, parse_timestamp
from waferline.operators.joins import join_aggregates
from waferline.operators.running import NamedColumns, with_running_columns
from waferline.schemas import PROCESS_STEP, SENSOR_READINGS
from waferline.scratch import materialize

WAFER = ["batch_no", "slot_no"]
RECORD_ORDER = ["step_id", "record_id"]

# Record ids are unique, so a block of a wafer's records never exceeds 2 ** _BLOCK_BITS rows.
_BLOCK_BITS = 16


def _assign_blocks(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Add `block` and the per-wafer `aggregates` for skewed wafers that exceed the block size.

    For all other wafers these columns are null, so one window partition covers the whole route.
    """
    wafer_stats = records.groupBy(*WAFER).agg(F.count("*").alias("_size"), *aggregates)
    skewed_wafers = wafer_stats.filter(F.col("_size") > 1 << _BLOCK_BITS)
    # limit(0) lets the optimizer eliminate the empty relation and every join that depends on it.
    skewed_wafers = (
        skewed_wafers.limit(0)
        if skewed_wafers.isEmpty()
        else materialize(skewed_wafers)
    )
    block = F.struct("step_id", F.shiftright("record_id", _BLOCK_BITS).alias("records"))
    joined = join_aggregates(records, skewed_wafers, WAFER)
    return joined.withColumn("block", F.when(F.col("_size").isNotNull(), block)).drop(
        "_size"
    )


def _accumulate_along_route(
    blocks: DataFrame, totals: NamedColumns, latest: NamedColumns = None
) -> DataFrame:
    accumulated = with_running_columns(
        blocks, WAFER, RECORD_ORDER, F.col("block"), totals=totals, latest=latest
    )
    return accumulated.drop("block")


def step_timeline(records: DataFrame) -> DataFrame:
    """Add ids and start and end times, assuming steps run back to back from the wafer's start."""
    min_start = F.min("wafer_start")
    blocks = _assign_blocks(records, min_start.alias("_start"))
    wafer_start = F.coalesce(
        "_start", min_start.over(Window.partitionBy(*WAFER, "block"))
    )
    with_start = blocks.withColumn("wafer_start", wafer_start).drop("_start")
    end_time = F.col("wafer_start") + interval_seconds(F.col("elapsed"))
    return (
        _accumulate_along_route(with_start, {"elapsed": F.col("duration_sec")})
        .withColumns(
            {
                "batch_id": naming.batch_id(),
                "wafer_id": naming.wafer_id(),
                "start_time": end_time - interval_seconds(F.zeroifnull("duration_sec")),
                "end_time": end_time,
            }
        )
        .drop("elapsed")
    )


def running_yield(records: DataFrame) -> DataFrame:
    """Add the remaining yield after each record and the failure reason from the latest anomaly."""
    accumulated = _accumulate_along_route(
        _assign_blocks(records),
        totals={"lost": finite_or_null("yield_loss")},
        latest={"culprit": F.when(F.col("is_anomaly"), F.col("step_name"))},
    )
    remaining_yield = F.greatest(F.col("base_yield") - F.col("lost"), F.lit(0.0))
    reason = F.coalesce(F.concat("culprit", F.lit(ANOMALY_SUFFIX)), F.lit(NO_FAILURE))
    return accumulated.withColumns(
        {
            "yield_after": F.when(is_finite("base_yield"), remaining_yield),
            "failure_reason_code": reason,
        }
    ).drop("lost", "culprit")


def nest_logs(records: DataFrame) -> DataFrame:
    """Build one log per wafer, collecting its records into an ordered `process_flow` array."""
    sortable_step = F.struct(*RECORD_ORDER, F.struct(*PROCESS_STEP.names).alias("step"))
    flows = (
        step_timeline(records)
        .groupBy("wafer_id", "batch_id")
        .agg(F.sort_array(F.collect_list(sortable_step))["step"].alias("process_flow"))
    )
    return flows.select(
        "wafer_id",
        "batch_id",
        F.element_at("process_flow", 1)["start_time"].alias("start_time"),
        F.element_at("process_flow", -1)["end_time"].alias("end_time"),
        "process_flow",
    )


def describe_logs(logs: DataFrame) -> DataFrame:
    """Summarize each log, formatting its process flow as `step:name:tool>step:name:tool`."""

    def format_step(step: Column) -> Column:
        parts = (
            step[name].cast("string")
            for name in ("step_id", "step_name", "equipment_id")
        )
        return F.array_join(F.array(*parts), ":", "")

    return logs.select(
        "wafer_id",
        "batch_id",
        "start_time",
        "end_time",
        F.array_size("process_flow").cast("bigint").alias("step_count"),
        F.try_element_at("process_flow", F.lit(-1))["start_time"].alias(
            "last_step_start"
        ),
        F.array_join(F.transform("process_flow", format_step), ">").alias("flow_text"),
    )


def unpivot_samples(samples: DataFrame) -> DataFrame:
    """Unpivot each sample into three typed readings. Unparseable timestamps and dates become null."""
    id_columns = {
        "reading_time": parse_timestamp("sample_time"),
        "equipment_id": F.col("equipment_id"),
        "wafer_id": naming.wafer_id(),
        "dt": parse_date("day_label"),
    }
    wide = samples.select(
        *[value.alias(name) for name, value in id_columns.items()],
        *[F.col(sensor.lower()).alias(sensor) for sensor in MAIN_SENSORS],
    )
    long = wide.unpivot(
        list(id_columns), list(MAIN_SENSORS), "sensor_name", "sensor_value"
    )
    return long.select(*SENSOR_READINGS.names)
