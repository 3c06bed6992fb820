"""Attribute wafer yield to tools and other process factors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.models.factors import wafer_factors, with_factor_sets
from waferline.models.linear import fit_ridge
from waferline.operators.joins import join_aggregates, union_by_name
from waferline.operators.results import wafer_yields
from waferline.operators.steps import flatten_steps
from waferline.scratch import materialize


def estimate_tool_effects(
    logs: DataFrame, results: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return each tool's mean yield, raw and adjusted for the other tools its wafers ran on."""
    tool_factors = flatten_steps(logs).select(
        "wafer_id", F.col("equipment_id").alias("factor")
    )
    wafers = materialize(
        with_factor_sets(wafer_yields(results), tool_factors, ["wafer_id"]).filter(
            F.size("factors") > 0
        )
    )
    model = fit_ridge(wafers, "wafer_yield", penalty)
    return model.with_effects(_aggregate_by_factor(wafers)).select(
        F.col("factor").alias("equipment_id"),
        "wafer_count",
        "raw_avg_yield",
        (F.col("effect") + model.mean).alias("adjusted_yield"),
    )


def _aggregate_by_factor(wafers: DataFrame) -> DataFrame:
    return (
        wafers.select(F.explode("factors").alias("factor"), "wafer_yield")
        .groupBy("factor")
        .agg(
            F.count("*").alias("wafer_count"),
            F.avg("wafer_yield").alias("raw_avg_yield"),
        )
    )


def explain_losses(
    readings: DataFrame,
    logs: DataFrame,
    results: DataFrame,
    equipment: DataFrame,
    min_shortfall: float = 3.0,
    penalty: float = 5.0,
) -> DataFrame:
    """Rank likely root causes for each wafer more than `min_shortfall` points below mean yield.

    An additive yield model is fitted to all wafers. A cause's `lost_points` is its effect
    discounted by its prevalence, since a factor common to all wafers cannot explain a shortfall.
    Each wafer's `lost_points` sum to its shortfall: losses are scaled down if their total exceeds
    it, and any residual is reported as a cause of kind `unexplained`.
    """
    factors = materialize(
        wafer_factors(readings, logs)
        .groupBy("wafer_id", "step_id", "kind", "cause", "factor")
        .agg(F.min("equipment_id").alias("equipment_id"))
    )
    wafers = materialize(with_factor_sets(wafer_yields(results), factors, ["wafer_id"]))
    model = fit_ridge(wafers, "wafer_yield", penalty)

    rarity_weight = 1 - F.col("wafer_count") / wafers.agg(F.count("*")).scalar()
    factor_losses = model.with_effects(_aggregate_by_factor(wafers)).select(
        "factor", (-F.col("effect") * rarity_weight).alias("cost")
    )
    shortfall = F.round(model.mean - F.col("wafer_yield"), 6).alias("shortfall")
    low_yield_wafers = wafers.select("wafer_id", "wafer_yield", shortfall).filter(
        F.col("shortfall") > min_shortfall
    )
    causes = materialize(
        join_aggregates(
            factors, low_yield_wafers.select("wafer_id"), ["wafer_id"], "left_semi"
        )
        .join(factor_losses, "factor")
        .groupBy("wafer_id", "kind", "step_id", "cause")
        .agg(
            F.min("equipment_id").alias("equipment_id"),
            F.round(F.sum("cost"), 6).alias("lost_points"),
        )
        .filter(F.col("lost_points") > 0)
    )

    wafer_window = Window.partitionBy("wafer_id")
    rank_window = wafer_window.orderBy(F.desc("lost_points"), "step_id", "cause")
    loss_fraction = F.col("lost_points") / F.sum("lost_points").over(wafer_window)
    return (
        union_by_name(causes, _unexplained_losses(low_yield_wafers, causes))
        .join(low_yield_wafers, "wafer_id")
        .join(equipment.select("equipment_id", "tool_type"), "equipment_id", "left")
        .select(
            *low_yield_wafers.columns,
            F.row_number().over(rank_window).alias("cause_rank"),
            "kind",
            "step_id",
            "equipment_id",
            "tool_type",
            "cause",
            F.round(loss_fraction * F.col("shortfall"), 6).alias("lost_points"),
        )
    )


def _unexplained_losses(low_yield_wafers: DataFrame, causes: DataFrame) -> DataFrame:
    explained_losses = causes.groupBy("wafer_id").agg(
        F.sum("lost_points").alias("explained")
    )
    residual = F.round(F.col("shortfall") - F.zeroifnull("explained"), 6)
    return (
        low_yield_wafers.join(explained_losses, "wafer_id", "left")
        .filter(residual > 0)
        .select(
            "wafer_id",
            F.lit("unexplained").alias("kind"),
            F.lit("no recorded cause").alias("cause"),
            residual.alias("lost_points"),
        )
    )
