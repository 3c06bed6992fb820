"""Identify other wafers that a fault may have affected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import ANOMALY_SUFFIX, ETCH_STEP, PRESSURE, PRESSURE_SPIKE_THRESHOLD
from waferline.functions.clock import SECONDS_PER_HOUR, interval_seconds, time_bin
from waferline.operators.joins import join_aggregates, drop_null_rows, union_by_name
from waferline.operators.readings import filter_valid_readings
from waferline.operators.results import wafers_failing_with
from waferline.operators.running import with_running_columns
from waferline.operators.steps import PASS_KEY, passes, extract_valid_steps
from waferline.scratch import materialize

PASS_ORDER = ["start_time", "end_time", "wafer_id", "step_id", "equipment_id"]


def wafers_at_risk(
    readings: DataFrame, logs: DataFrame, lookback_sec: int = 1800
) -> DataFrame:
    """Return passes that started within `lookback_sec` after a pressure spike on the same tool.

    Avoids a range join by taking the difference of the tool's running spike count at both ends of
    each pass's lookback window. The cost stays linear regardless of the spikes per window.
    """
    spikes = (
        drop_null_rows(filter_valid_readings(readings, [PRESSURE]), "reading_time")
        .filter(F.col("sensor_value") > PRESSURE_SPIKE_THRESHOLD)
        .groupBy("equipment_id", F.col("reading_time").alias("time"))
        .agg(F.max("sensor_value").alias("peak"))
    )
    start = F.col("start_time")
    window_bounds = passes(logs).withColumn(
        "time", F.explode(F.array(start - interval_seconds(lookback_sec), start))
    )
    is_spike = F.col("peak").isNotNull()
    # Window bounds have a null peak, so they sort before a spike at the same time and exclude it.
    timeline = with_running_columns(
        materialize(union_by_name(spikes, window_bounds)),
        ["equipment_id"],
        ["time", "peak"],
        time_bin("time", SECONDS_PER_HOUR),
        totals={"spikes": is_spike.cast("int")},
        latest={"spike": F.when(is_spike, F.struct("time", "peak"))},
    )
    return (
        timeline.filter(~is_spike)
        .groupBy(*PASS_KEY)
        .agg(
            F.max("spike.time").alias("last_spike_time"),
            F.max_by("spike.peak", "time").alias("last_spike_value"),
            (F.max("spikes") - F.min("spikes")).alias("spike_count"),
        )
        .filter(F.col("spike_count") > 0)
    )


def contamination_spread(
    logs: DataFrame,
    results: DataFrame,
    step_name: str = ETCH_STEP,
    max_handovers: int = 3,
) -> DataFrame:
    """Return wafers that a fault at `step_name` may have contaminated through shared tools.

    An exposed wafer stays exposed and exposes the next wafer on the same tool (a handover). Only
    each wafer's earliest exposed pass needs tracking, so the traversal takes one join per
    handover regardless of route length.
    """
    sort_key = F.struct(*PASS_ORDER)
    runs = materialize(
        extract_valid_steps(logs)
        .groupBy(*PASS_KEY)
        .agg(F.bool_or(F.col("step_name") == step_name).alias("at_step"))
    )
    runs_with_previous = with_running_columns(
        runs,
        ["equipment_id"],
        PASS_ORDER,
        time_bin("start_time", SECONDS_PER_HOUR),
        previous={"giver": sort_key},
    )
    handovers = materialize(
        runs_with_previous.filter(F.col("giver.wafer_id") != F.col("wafer_id")).select(
            F.col("giver.wafer_id").alias("wafer_id"), "giver", sort_key.alias("taker")
        )
    )

    failed_wafers = wafers_failing_with(results, step_name + ANOMALY_SUFFIX)
    source_runs = join_aggregates(
        runs.filter("at_step"), failed_wafers, ["wafer_id"], "left_semi"
    )
    exposures = _get_earliest_exposures(
        source_runs.withColumns({"since": sort_key, "handovers": F.lit(0)})
    )
    for depth in range(1, max_handovers + 1):
        downstream_exposures = (
            join_aggregates(handovers, exposures, ["wafer_id"], "inner")
            .filter(F.col("giver") >= F.col("since"))
            .select(
                "taker.wafer_id",
                F.col("taker").alias("since"),
                F.lit(depth).alias("handovers"),
            )
        )
        exposures = materialize(
            _get_earliest_exposures(union_by_name(exposures, downstream_exposures))
        )

    return (
        join_aggregates(runs, exposures, ["wafer_id"], "inner")
        .filter(sort_key >= F.col("since"))
        .groupBy("wafer_id", "handovers")
        .agg(
            F.count("*").alias("exposed_passes"),
            F.min("start_time").alias("first_exposed"),
        )
    )


def _get_earliest_exposures(exposures: DataFrame) -> DataFrame:
    return exposures.groupBy("wafer_id").agg(
        F.min("since").alias("since"), F.min("handovers").alias("handovers")
    )
