"""Forecast each tool's yield using simple exponential smoothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions.numbers import EPSILON
from waferline.operators.joins import drop_null_rows
from waferline.operators.results import with_wafer_yield
from waferline.operators.steps import flatten_steps

ALPHAS = [tenths / 10 for tenths in range(1, 10)]


def forecast_tools(logs: DataFrame, results: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each tool's best-fitting smoothing factor and next-day yield forecast.

    Yields are first averaged per tool and day, so series length is bounded by the number of days.
    """
    tool_visits = flatten_steps(logs, "dt").select("wafer_id", "equipment_id", "dt")
    series = (
        with_wafer_yield(
            drop_null_rows(tool_visits, "equipment_id").distinct(), results
        )
        .groupBy("equipment_id", "dt")
        .agg(F.avg("wafer_yield").alias("value"))
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("day_count"),
            F.max("dt").alias("last_dt"),
            F.sort_array(F.collect_list(F.struct("dt", "value")))["value"].alias(
                "values"
            ),
        )
        .filter(F.col("day_count") >= min_days)
    )
    min_error = F.array_min("fits.error")
    best_fit = F.filter("fits", lambda fit: fit["error"] <= min_error + EPSILON)[0]
    return series.withColumn(
        "fits", F.transform(F.lit(ALPHAS), _exponential_smoothing)
    ).select(
        "equipment_id",
        "day_count",
        "last_dt",
        best_fit["alpha"].alias("alpha"),
        F.sqrt(best_fit["error"] / (F.col("day_count") - 1)).alias("rmse"),
        best_fit["level"].alias("next_yield"),
    )


def _exponential_smoothing(alpha: Column) -> Column:
    """Smooth `values` with `alpha`; return the final level and sum of squared one-step errors."""

    def build_state(level: Column, error: Column) -> Column:
        return F.struct(
            alpha.alias("alpha"), level.alias("level"), error.alias("error")
        )

    def update_state(state: Column, value: Column) -> Column:
        residual = value - state["level"]
        return build_state(
            state["level"] + alpha * residual, state["error"] + residual * residual
        )

    return F.aggregate(
        "values", build_state(F.col("values")[0], F.lit(0.0)), update_state
    )
