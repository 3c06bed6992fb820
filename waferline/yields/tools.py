"""Yield analysis by tool, tool pair and tool model to identify sources of low yield."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions.moments import weighted_comoment, weighted_mean
from waferline.functions.numbers import false_if_null
from waferline.operators.equipment import build_equipment_versions
from waferline.operators.joins import drop_null_rows
from waferline.operators.results import with_wafer_yield
from waferline.operators.steps import flatten_steps
from waferline.scratch import materialize

STATION_KEY = ["step_id", "equipment_id"]


def _get_station_visits(logs: DataFrame) -> DataFrame:
    return drop_null_rows(flatten_steps(logs), "wafer_id", *STATION_KEY).select(
        "wafer_id", *STATION_KEY
    )


def compute_tool_commonality(
    logs: DataFrame, results: DataFrame, t_score_threshold: float = -3.0
) -> DataFrame:
    """Run Welch's t-test on each tool's wafer yields against wafers that ran the step only on other tools.

    Comparison group statistics are derived by subtracting the tool's aggregates from the step's,
    which avoids joining each wafer to every tool. Zero variance in that group is detected by
    counting distinct yields, which is not subject to floating-point error.
    """
    visits = materialize(
        with_wafer_yield(_get_station_visits(logs).distinct(), results)
    )
    step_yield_counts = visits.groupBy("step_id", "wafer_yield").agg(
        F.count_distinct("wafer_id").alias("at_step")
    )
    tool_yield_counts = visits.groupBy(*STATION_KEY, "wafer_yield").agg(
        F.count("*").alias("on_tool")
    )
    step_stats = step_yield_counts.groupBy("step_id").agg(
        _weighted_yield_stats("at_step").alias("step")
    )
    tool_stats = (
        tool_yield_counts.join(step_yield_counts, ["step_id", "wafer_yield"])
        .groupBy(*STATION_KEY)
        .agg(
            _weighted_yield_stats("on_tool").alias("tool"),
            F.count_if(F.col("on_tool") == F.col("at_step")).alias("own_values"),
        )
    )

    tool, step = F.col("tool"), F.col("step")
    other_count = step["wafers"] - tool["wafers"]
    other_mean = F.try_divide(
        step["wafers"] * step["mean"] - tool["wafers"] * tool["mean"], other_count
    )
    mean_diff = tool["mean"] - other_mean
    between_sum_squares = (
        mean_diff * mean_diff * tool["wafers"] * other_count / step["wafers"]
    )
    other_has_variance = step["values"] - F.col("own_values") > 1
    other_sum_squares = F.when(
        other_has_variance,
        F.greatest(step["squares"] - tool["squares"] - between_sum_squares, F.lit(0.0)),
    ).otherwise(0.0)
    standard_error = F.sqrt(
        tool["squares"] / (tool["wafers"] - 1) / tool["wafers"]
        + other_sum_squares / (other_count - 1) / other_count
    )
    t_score = F.when(
        (tool["wafers"] > 1) & (other_count > 1),
        F.try_divide(mean_diff, standard_error),
    )
    return tool_stats.join(step_stats, "step_id").select(
        *STATION_KEY,
        tool["wafers"].alias("tool_wafers"),
        other_count.alias("other_wafers"),
        tool["mean"].alias("tool_avg_yield"),
        other_mean.alias("other_avg_yield"),
        t_score.alias("t_score"),
        false_if_null(t_score < t_score_threshold).alias("is_suspect"),
    )


def _weighted_yield_stats(weight_col: str) -> Column:
    """Aggregate distinct yields into summary statistics, weighted by the wafer count in `weight_col`."""
    return F.struct(
        F.count("*").alias("values"),
        F.sum(weight_col).alias("wafers"),
        weighted_mean("wafer_yield", weight_col).alias("mean"),
        weighted_comoment("wafer_yield", "wafer_yield", weight_col).alias("squares"),
    )


def compute_pair_yield(logs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the observed and expected yield of the wafers shared by each pair of stations.

    Expected yield assumes the two stations' effects are additive. Wafers are first grouped by path
    (the set of stations visited, whose size is bounded by the available equipment), so pairs are
    generated once per path rather than once per wafer.
    """
    wafer_stations = (
        _get_station_visits(logs)
        .groupBy("wafer_id")
        .agg(F.sort_array(F.collect_set(F.struct(*STATION_KEY))).alias("stations"))
    )
    paths = materialize(
        with_wafer_yield(wafer_stations, results)
        .groupBy("stations")
        .agg(F.count("*").alias("wafers"), F.avg("wafer_yield").alias("path_yield"))
    )
    mean_yield = weighted_mean("path_yield", "wafers")
    station_yields = (
        paths.select("*", F.inline("stations")).groupBy(*STATION_KEY).agg(mean_yield)
    )

    station_a_key = ["step_a", "tool_a"]
    station_b_key = ["step_b", "tool_b"]
    later_stations = F.filter(
        "stations", lambda station: station["step_id"] > F.col("step_a")
    )
    pair_yields = (
        paths.select("*", F.inline("stations").alias(*station_a_key))
        .select("*", F.inline(later_stations).alias(*station_b_key))
        .groupBy(*station_a_key, *station_b_key)
        .agg(F.sum("wafers").alias("wafer_count"), mean_yield.alias("avg_yield"))
    )
    expected_yield = (
        F.col("yield_a") + F.col("yield_b") - paths.agg(mean_yield).scalar()
    )
    return (
        pair_yields.join(station_yields.toDF(*station_a_key, "yield_a"), station_a_key)
        .join(station_yields.toDF(*station_b_key, "yield_b"), station_b_key)
        .select(*pair_yields.columns, expected_yield.alias("expected_yield"))
    )


def compute_yield_by_model(
    logs: DataFrame, results: DataFrame, equipment: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute yield per tool and model, using the model in effect when each wafer started on the tool."""
    versions = build_equipment_versions(equipment, updates).select(
        F.col("equipment_id").alias("tool"), "model_name", "valid_from", "valid_to"
    )
    start_time = F.col("start_time")
    point_in_time_condition = (
        (F.col("equipment_id") == F.col("tool"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= start_time))
        & (F.col("valid_to").isNull() | (start_time < F.col("valid_to")))
    )
    runs = (
        drop_null_rows(flatten_steps(logs), "equipment_id", "start_time")
        .join(materialize(versions), point_in_time_condition, "left")
        .groupBy("wafer_id", "equipment_id", "model_name")
        .agg(F.min(start_time).alias("first_run"), F.max(start_time).alias("last_run"))
    )
    return (
        with_wafer_yield(runs, results)
        .groupBy("equipment_id", "model_name")
        .agg(
            F.count("*").alias("wafer_count"),
            F.avg("wafer_yield").alias("avg_yield"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )
    )
