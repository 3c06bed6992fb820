"""The star schema join that feeds the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import ETCH_STEP, PRESSURE
from waferline.operators.products import tiled_join
from waferline.operators.results import REASON_COLUMN, YIELD_COLUMN
from waferline.plans.loading import Target
from waferline.schemas import PROCESS_FACT, YIELD_FACT

VIEW_NAME = "etch_yield_view"
MEAN_PRESSURE = f"avg_{PRESSURE}_avg"


def filter_by_step(df: DataFrame, step_name: str | None = ETCH_STEP) -> DataFrame:
    """Filter to one process step, or return all rows if `step_name` is None."""
    return df if step_name is None else df.filter(F.col("step_name") == step_name)


def join_facts(yields: DataFrame, measurements: DataFrame) -> DataFrame:
    """Join yield results to measurements on `wafer_id` across all dates, keeping the result's `dt`.

    Both inputs are read twice, so materialize any input that is not already persisted.
    """
    return tiled_join(yields, measurements.drop("dt"), "wafer_id")


def join_equipment(df: DataFrame, equipment: DataFrame) -> DataFrame:
    """Add `tool_type`, dropping rows with no match in the equipment dimension."""
    return df.join(equipment.select("equipment_id", "tool_type"), "equipment_id")


def yield_view(
    yields: DataFrame,
    measurements: DataFrame,
    equipment: DataFrame,
    step_name: str | None = ETCH_STEP,
) -> DataFrame:
    """Join the two fact tables into one row per yield result and step run on a known tool."""
    run_columns = [
        "tool_type",
        "duration_sec",
        F.col(f"{PRESSURE}_avg").alias(MEAN_PRESSURE),
    ]
    runs = join_equipment(filter_by_step(measurements, step_name), equipment)
    results = yields.select("wafer_id", "dt", YIELD_COLUMN, REASON_COLUMN)
    return join_facts(results, runs.select("wafer_id", *run_columns)).drop("wafer_id")


def register_view(df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register `df` as a session-scoped temp view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def warehouse_view(warehouse: Target, step_name: str | None = ETCH_STEP) -> DataFrame:
    """Build and register the yield view from a loaded warehouse."""
    source_tables = map(warehouse.table, (YIELD_FACT, PROCESS_FACT, "dim_equipment"))
    return register_view(yield_view(*source_tables, step_name))
