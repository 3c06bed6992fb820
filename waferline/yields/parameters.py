"""Analysis of how process parameters relate to yield."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import ETCH_STEP, PRESSURE
from waferline.functions.clock import interval_seconds, seconds_between
from waferline.functions.moments import weighted_mean
from waferline.functions.numbers import EPSILON, floor_to, integer_divide
from waferline.operators.joins import join_aggregates, union_by_name
from waferline.operators.readings import (
    pass_means,
    step_signatures,
    filter_valid_readings,
    join_readings_to_passes,
)
from waferline.operators.results import with_wafer_yield
from waferline.operators.running import with_running_columns
from waferline.operators.steps import flatten_steps, passes
from waferline.scratch import materialize


def compute_yield_correlations(
    readings: DataFrame, logs: DataFrame, results: DataFrame
) -> DataFrame:
    """Fit per-step linear regressions of yield on duration and on each main sensor."""
    runs = passes(logs)
    durations = runs.withColumns(
        {
            "parameter": F.lit("duration"),
            "level": seconds_between("start_time", "end_time"),
        }
    )
    sensor_means = pass_means(readings, runs).withColumnsRenamed(
        {"sensor_name": "parameter", "avg_value": "level"}
    )
    parameter_means = (
        union_by_name(durations, sensor_means)
        .groupBy("wafer_id", "step_id", "parameter")
        .agg(F.avg("level").alias("level"))
    )

    def has_variation(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) >= EPSILON

    can_fit = (
        (F.count("*") >= 3) & has_variation("level") & has_variation("wafer_yield")
    )
    slope = F.when(
        can_fit, F.try_divide(F.covar_pop("level", "wafer_yield"), F.var_pop("level"))
    )
    correlation = F.try_divide(
        slope * F.stddev_pop("level"), F.stddev_pop("wafer_yield")
    )
    return (
        with_wafer_yield(parameter_means, results)
        .groupBy("step_id", "parameter")
        .agg(
            F.count("*").alias("wafer_count"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (F.avg("wafer_yield") - slope * F.avg("level")).alias("intercept"),
        )
    )


def compute_process_window(
    readings: DataFrame,
    logs: DataFrame,
    results: DataFrame,
    step_name: str = ETCH_STEP,
    pressure_bin_torr: float = 0.5,
    duration_bin_sec: int = 10,
) -> DataFrame:
    """Aggregate yield by bins of a step's mean pressure and duration."""
    run_key = ["wafer_id", "equipment_id", "start_time", "end_time"]
    runs = (
        flatten_steps(logs)
        .filter(F.col("step_name") == step_name)
        .select(*run_key)
        .distinct()
    )
    # Round first so that floating-point summation order cannot move a mean across a bin boundary.
    pressure_from = floor_to(F.round(F.avg("sensor_value"), 6), pressure_bin_torr)
    duration_from = (
        integer_divide(
            F.col("end_time") - F.col("start_time"), interval_seconds(duration_bin_sec)
        )
        * duration_bin_sec
    )
    wafer_bins = (
        join_readings_to_passes(filter_valid_readings(readings, [PRESSURE]), runs)
        .groupBy(*run_key)
        .agg(pressure_from.alias("pressure_from"))
        .groupBy("wafer_id", "pressure_from", duration_from.alias("duration_from"))
        .agg(F.count("*").alias("runs"))
    )
    return (
        with_wafer_yield(wafer_bins, results)
        .groupBy("pressure_from", "duration_from")
        .agg(
            F.sum("runs").alias("etch_count"),
            F.count("*").alias("wafer_count"),
            weighted_mean("wafer_yield", "runs").alias("avg_yield"),
            F.min("wafer_yield").alias("min_yield"),
        )
    )


def build_scatter_sample(
    readings: DataFrame,
    logs: DataFrame,
    results: DataFrame,
    samples_per_stratum: int = 50,
    stratum_width: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Build a yield-stratified sample for a scatter plot of etch pressure against yield.

    Systematic sampling selects up to `samples_per_stratum` wafers from each stratum, at regular
    intervals in yield order from a seeded random offset. Wafers in a stratum have equal selection
    probability, and the sample mean is within one sampling interval of the stratum mean.
    """
    signatures = step_signatures(readings, logs, sensors=[PRESSURE])
    pressures = signatures.withColumnRenamed("pressure", "etch_pressure")
    stratum = floor_to("wafer_yield", stratum_width).cast("int")
    points = materialize(
        with_wafer_yield(pressures, results).withColumns(
            {"yield_from": stratum, "lot": F.xxhash64("wafer_id", F.lit(seed))}
        )
    )
    strata = points.groupBy("yield_from").agg(
        F.count("*").alias("size"),
        F.pmod(F.bit_xor("lot"), F.count("*")).alias("start"),
    )
    sort_cols = ["wafer_yield", "lot", "wafer_id"]
    ranked = with_running_columns(
        points, ["yield_from"], sort_cols, totals={"rank": F.lit(1)}
    )

    stratum_size = F.col("size")
    sample_size = F.least(stratum_size, F.lit(samples_per_stratum))
    scaled_position = F.col("start") + F.col("rank") * sample_size
    return (
        join_aggregates(ranked, strata, ["yield_from"], "inner")
        .filter(scaled_position % stratum_size < sample_size)
        .select(
            "yield_from",
            integer_divide(scaled_position, stratum_size).cast("int").alias("draw_no"),
            "wafer_id",
            "wafer_yield",
            "etch_pressure",
            (stratum_size / sample_size).alias("weight"),
        )
    )
