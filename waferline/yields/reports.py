"""Yield reports by day, batch, tool and failure reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import NO_FAILURE
from waferline.functions.clock import week_start
from waferline.functions.moments import weighted_mean
from waferline.operators.joins import join_aggregates, drop_null_rows
from waferline.operators.quantiles import aggregate_with_quantiles
from waferline.operators.results import (
    REASON_COLUMN,
    YIELD_COLUMN,
    valid_results,
    wafer_yields,
)
from waferline.operators.running import with_running_columns, aggregate_trailing_days
from waferline.operators.steps import flatten_steps
from waferline.scratch import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def compute_daily_trend(results: DataFrame) -> DataFrame:
    """Compute daily yield statistics with the previous day's mean and a seven-day moving average."""
    daily_stats = aggregate_with_quantiles(
        wafer_yields(results, "dt"),
        ["dt"],
        {"median_yield": ("wafer_yield", 0.5)},
        F.count("*").alias("wafer_count"),
        F.avg("wafer_yield").alias("avg_yield"),
        F.min("wafer_yield").alias("min_yield"),
    )

    def get_lagged_value(lag_days: int, col_name: str) -> Column:
        return F.max(F.when(F.col("age") == lag_days, F.col(col_name)))

    return aggregate_trailing_days(
        daily_stats,
        [],
        7,
        *[
            get_lagged_value(0, name).alias(name)
            for name in daily_stats.columns
            if name != "dt"
        ],
        get_lagged_value(1, "avg_yield").alias("previous_avg_yield"),
        weighted_mean("avg_yield", "wafer_count").alias("avg_yield_7d"),
    )


def summarize_batches(results: DataFrame) -> DataFrame:
    """Return yield statistics, the failure count and the lowest-yield wafer for each batch."""
    wafers = (
        drop_null_rows(valid_results(results), "batch_id")
        .groupBy("batch_id", "wafer_id")
        .agg(
            F.min(YIELD_COLUMN).alias("wafer_yield"),
            F.bool_or(F.col(REASON_COLUMN) != NO_FAILURE).alias("failed"),
            F.max("dt").alias("dt"),
        )
    )
    return wafers.groupBy("batch_id").agg(
        F.count("*").alias("wafer_count"),
        F.count_if("failed").alias("failed_count"),
        F.avg("wafer_yield").alias("avg_yield"),
        F.stddev_samp("wafer_yield").alias("stddev_yield"),
        F.min("wafer_yield").alias("min_yield"),
        F.min(F.struct("wafer_yield", "wafer_id"))["wafer_id"].alias("worst_wafer_id"),
        F.max("dt").alias("last_dt"),
    )


def detect_low_yield_outliers(
    results: DataFrame, sigma_threshold: float = 3, min_batch_size: int = 5
) -> DataFrame:
    """Return wafers whose yield is far below their batch median.

    Uses the median absolute deviation (MAD) so that outliers do not mask each other.
    """
    wafers = materialize(drop_null_rows(wafer_yields(results, "batch_id"), "batch_id"))
    medians = aggregate_with_quantiles(
        wafers, ["batch_id"], {"batch_median": ("wafer_yield", 0.5)}
    )
    wafers_with_median = join_aggregates(wafers, medians, ["batch_id"])
    batch_stats = aggregate_with_quantiles(
        wafers_with_median.withColumn(
            "deviation", F.abs(F.col("wafer_yield") - F.col("batch_median"))
        ),
        ["batch_id"],
        {"mad": ("deviation", 0.5)},
        F.max("batch_median").alias("batch_median"),
        F.count("*").alias("batch_size"),
    )
    limits = batch_stats.filter(F.col("batch_size") >= min_batch_size).select(
        "batch_id",
        "batch_median",
        (F.col("batch_median") - sigma_threshold * MAD_TO_SIGMA * F.col("mad")).alias(
            "lower_limit"
        ),
        "batch_size",
    )
    wafers_with_limits = join_aggregates(wafers, limits, ["batch_id"], "inner")
    return wafers_with_limits.filter(F.col("wafer_yield") < F.col("lower_limit"))


def build_tool_rollup(
    logs: DataFrame, results: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Roll up yield by week, tool type and tool, counting each wafer once per group.

    Every grouping set includes `wafer_id`, which deduplicates wafers within each group.
    """
    wafers = (
        valid_results(results)
        .groupBy("wafer_id")
        .agg(
            F.min(YIELD_COLUMN).alias("wafer_yield"),
            week_start(F.min("dt")).alias("week_start"),
        )
    )
    visits = flatten_steps(logs).select("wafer_id", "equipment_id").distinct()
    visits_with_type = visits.join(
        equipment.select("equipment_id", "tool_type"), "equipment_id"
    )

    rollup_cols = ["week_start", "tool_type", "equipment_id"]
    grain = (
        F.when(F.grouping("equipment_id") == 0, "tool")
        .when(F.grouping("tool_type") == 0, "type")
        .when(F.grouping("week_start") == 0, "week")
        .otherwise("all")
    )
    grouping_sets = [
        ["wafer_id", *rollup_cols[:depth]] for depth in range(len(rollup_cols) + 1)
    ]
    return (
        join_aggregates(visits_with_type, wafers, ["wafer_id"], "inner")
        .groupingSets(grouping_sets, "wafer_id", *rollup_cols)
        .agg(grain.alias("grain"), F.min("wafer_yield").alias("wafer_yield"))
        .groupBy("grain", *rollup_cols)
        .agg(
            F.count("*").alias("wafer_count"),
            F.avg("wafer_yield").alias("avg_yield"),
            F.min("wafer_yield").alias("min_yield"),
        )
    )


def compute_loss_pareto(results: DataFrame) -> DataFrame:
    """Rank failure reasons by total yield points lost relative to the mean of passing wafers."""
    wafers = (
        drop_null_rows(valid_results(results), REASON_COLUMN)
        .groupBy("wafer_id")
        .agg(F.min(F.struct(YIELD_COLUMN, REASON_COLUMN)).alias("lowest"))
        .select("lowest.*")
    )
    is_passing = F.col(REASON_COLUMN) == NO_FAILURE
    baseline_yield = (
        wafers.filter(is_passing)
        .agg(F.coalesce(F.avg(YIELD_COLUMN), F.lit(100.0)))
        .first()[0]
    )
    loss_by_reason = materialize(
        wafers.filter(~is_passing)
        .groupBy(REASON_COLUMN)
        .agg(
            F.count("*").alias("wafer_count"),
            F.avg(YIELD_COLUMN).alias("avg_yield"),
            F.sum(F.greatest(baseline_yield - F.col(YIELD_COLUMN), F.lit(0.0))).alias(
                "lost_points"
            ),
        )
    )
    ranked = with_running_columns(
        loss_by_reason.withColumn("mildness", -F.round("lost_points", 6)),
        [],
        ["mildness", REASON_COLUMN],
        totals={"loss_rank": F.lit(1), "lost_so_far": F.col("lost_points")},
    )
    cumulative_share = F.try_divide(
        "lost_so_far", loss_by_reason.agg(F.sum("lost_points")).scalar()
    )
    return ranked.select(
        *loss_by_reason.columns, "loss_rank", cumulative_share.alias("cumulative_share")
    )
