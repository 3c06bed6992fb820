"""Build the data sets for the four dashboard panels."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.dashboard.view import MEAN_PRESSURE
from waferline.fab import ETCH_TOOL_TYPE, NO_FAILURE
from waferline.functions.numbers import finite_or_null
from waferline.functions.text import format_percent
from waferline.operators.joins import drop_null_rows, union_by_name
from waferline.operators.results import REASON_COLUMN, YIELD_COLUMN
from waferline.operators.running import with_running_columns
from waferline.scratch import materialize
from waferline.session import run_concurrently


def filter_by_tool_type(rows: DataFrame, tool_type: str = ETCH_TOOL_TYPE) -> DataFrame:
    return rows.filter(F.col("tool_type") == tool_type)


def exclude_passing_wafers(rows: DataFrame) -> DataFrame:
    """Drop rows whose failure reason is `NO_FAILURE`. Rows with a null reason are kept."""
    return rows.filter(~F.col(REASON_COLUMN).eqNullSafe(NO_FAILURE))


def average_yield(rows: DataFrame) -> DataFrame:
    """Return the mean of the finite yields, as a number and as a formatted percentage."""
    return rows.agg(
        F.count("*").alias("row_count"),
        F.count(finite_or_null(YIELD_COLUMN)).alias("value_count"),
        F.avg(finite_or_null(YIELD_COLUMN)).alias("avg_yield"),
    ).withColumn("avg_yield_text", format_percent("avg_yield"))


def yield_over_time(rows: DataFrame) -> DataFrame:
    """Return unaggregated yields sorted by tool type and date.

    Including yield in the sort key reduces skew by spreading a high-volume day across tasks.
    """
    return rows.select("dt", "tool_type", YIELD_COLUMN).orderBy(
        "tool_type", "dt", YIELD_COLUMN
    )


def pressure_vs_yield(view: DataFrame) -> DataFrame:
    """Return scatter plot points of mean pressure against yield for etchers."""
    return filter_by_tool_type(view).select(MEAN_PRESSURE, YIELD_COLUMN, REASON_COLUMN)


def failure_counts(rows: DataFrame) -> DataFrame:
    """Count rows per failure reason, excluding passing wafers and null reasons."""
    failed_df = drop_null_rows(exclude_passing_wafers(rows), REASON_COLUMN)
    return failed_df.groupBy(REASON_COLUMN).agg(F.count("*").alias("failure_count"))


def failures_by_frequency(rows: DataFrame) -> DataFrame:
    """Rank failure reasons by descending count. They are free text, so cardinality can be high."""
    counts_df = failure_counts(rows).withColumn("rarity", -F.col("failure_count"))
    ranked_df = with_running_columns(
        counts_df, [], ["rarity", REASON_COLUMN], totals={"frequency_rank": F.lit(1)}
    )
    return ranked_df.drop("rarity").orderBy("frequency_rank")


PANELS = {
    "kpi": average_yield,
    "trend": yield_over_time,
    "scatter": pressure_vs_yield,
    "failures": failures_by_frequency,
}


def refresh(view: DataFrame, output_root: str) -> DataFrame:
    """Write each panel's data to `<output_root>/<panel>` and return summary metrics.

    All panels are computed from one materialized snapshot of the view, so a concurrent load
    cannot make them inconsistent.
    """
    snapshot_df = materialize(view)

    def write_panel(panel: str) -> None:
        PANELS[panel](snapshot_df).write.parquet(
            f"{output_root}/{panel}", mode="overwrite"
        )

    run_concurrently(
        view.sparkSession, *[partial(write_panel, panel) for panel in PANELS]
    )
    return union_by_name(
        _summary(snapshot_df, "kpi"),
        _summary(snapshot_df, "trend", F.col("tool_type")),
        _summary(filter_by_tool_type(snapshot_df), "scatter", F.col(REASON_COLUMN)),
        _summary(
            drop_null_rows(exclude_passing_wafers(snapshot_df), REASON_COLUMN),
            "failures",
            F.col(REASON_COLUMN),
        ),
    )


def _summary(rows: DataFrame, panel: str, label: Column | None = None) -> DataFrame:
    metrics = [
        F.count("*").alias("row_count"),
        F.avg(finite_or_null(YIELD_COLUMN)).alias("avg_yield"),
        F.avg(MEAN_PRESSURE).alias("avg_pressure"),
    ]
    if label is None:
        summary_df = rows.agg(F.lit("all").alias("label"), *metrics)
    else:
        summary_df = rows.groupBy(label.alias("label")).agg(*metrics)
    return summary_df.select(F.lit(panel).alias("panel"), "*")
