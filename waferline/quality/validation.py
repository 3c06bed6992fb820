"""Row-level validation of sensor readings and wafer logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import MAIN_SENSORS
from waferline.functions.clock import interval_seconds
from waferline.functions.numbers import any_of, finite_or_null
from waferline.schemas import PROCESS_STEP
from waferline.sources.writing import unsorted_writes


def with_rejection_reason(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first failed check, or null if all checks pass."""
    known_tools = equipment.select("equipment_id", F.lit(True).alias("is_listed"))
    checks = {
        "no_time": F.col("reading_time").isNull(),
        "no_wafer": _is_blank("wafer_id"),
        "unknown_tool": F.col("is_listed").isNull(),
        "no_sensor": _is_blank("sensor_name"),
        "no_value": finite_or_null("sensor_value").isNull(),
        "negative_value": (F.col("sensor_value") < 0)
        & F.col("sensor_name").isin(*MAIN_SENSORS),
    }
    reason = F.coalesce(*_failed_check_names(checks)).alias("reason")
    return readings.join(known_tools, "equipment_id", "left").select(
        *readings.columns, reason
    )


def quarantine_invalid_readings(
    readings: DataFrame, equipment: DataFrame, path: str
) -> DataFrame:
    """Write accepted and quarantined `verdict` partitions in one pass; return quarantined rows."""
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    validated = with_rejection_reason(readings, equipment).withColumn(
        "verdict", verdict
    )
    writer = validated.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    with unsorted_writes(readings.sparkSession):
        writer.parquet(path, mode="overwrite")
    written = readings.sparkSession.read.schema(validated.schema).parquet(path)
    return written.filter(F.col("verdict") == "quarantined").drop("verdict")


def count_log_issues(
    logs: DataFrame, equipment: DataFrame, route: DataFrame
) -> DataFrame:
    """Count data quality issues in logs and their process steps by day, wafer and issue type."""
    flow = F.col("process_flow")
    steps_with_previous_end = F.transform(
        flow,
        lambda step, index: F.struct(
            step.alias("step"), F.get(flow, index - 1)["end_time"].alias("previous_end")
        ),
    )
    known_tools = equipment.select(F.col("equipment_id").alias("listed_tool"))
    route_steps = route.select(
        "process_step_id", F.col("step_name").alias("route_name")
    )
    exploded_steps = (
        logs.select(
            "dt",
            "wafer_id",
            F.posexplode_outer(steps_with_previous_end).alias("position", "at"),
        )
        .select("dt", "wafer_id", "position", "at.previous_end", "at.step.*")
        .join(known_tools, F.col("equipment_id") == F.col("listed_tool"), "left")
        .join(route_steps, F.col("step_id") == F.col("process_step_id"), "left")
    )

    start = F.col("start_time")
    end = F.col("end_time")
    has_null_field = any_of(*[F.col(name).isNull() for name in PROCESS_STEP.names])
    checks = {
        "no_wafer": F.col("wafer_id").isNull() & (F.zeroifnull("position") == 0),
        "no_flow": F.col("position").isNull(),
        "missing_field": F.col("position").isNotNull() & has_null_field,
        "reversed": end < start,
        "wrong_duration": F.abs(end - start - interval_seconds(F.col("duration_sec")))
        >= interval_seconds(1),
        "unknown_tool": F.col("equipment_id").isNotNull()
        & F.col("listed_tool").isNull(),
        "unknown_step": F.col("step_id").isNotNull()
        & F.col("process_step_id").isNull(),
        "wrong_name": F.col("step_name") != F.col("route_name"),
        "out_of_order": start < F.col("previous_end"),
    }
    return (
        exploded_steps.select(
            "dt",
            "wafer_id",
            F.explode(F.array(*_failed_check_names(checks))).alias("issue"),
        )
        .filter(F.col("issue").isNotNull())
        .groupBy("dt", "wafer_id", "issue")
        .agg(F.count("*").alias("issue_count"))
    )


def _is_blank(column_name: str) -> Column:
    return F.col(column_name).isNull() | (F.col(column_name) == "")


def _failed_check_names(checks: dict[str, Column]) -> list[Column]:
    """Return one column per check: its name if the row fails it, otherwise null."""
    return [F.when(has_failed, name) for name, has_failed in checks.items()]
