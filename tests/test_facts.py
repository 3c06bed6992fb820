"""Tests for the fact tables and dashboard against hand-calculated results."""

import pytest

from tests.building import NAN, at, day, make_table_df, log, make_reading, result, step
from tests.comparison import assert_rows_equal, collect_rows
from waferline.dashboard import view
from waferline.fab import PRESSURE
from waferline.operators import measurements, pilot
from waferline.operators.joins import align_columns
from waferline.operators.results import select_final_results
from waferline.operators.steps import flatten_steps
from waferline.schemas import YIELD_FEED

PRESSURE_COLUMNS = [f"{PRESSURE}_{name}" for name in ("avg", "max", "stddev")]


def test_duplicate_logs_and_readings_do_not_cause_join_explosion(spark):
    def make_duplicates(table_name, row):
        return (
            make_table_df(spark, table_name, row)
            .selectExpr("*", "explode(sequence(1, 200000))")
            .drop("col")
        )

    steps_df = flatten_steps(make_duplicates("wafer_logs", log(step(0, 60))), "dt")
    stats_df = measurements.step_statistics(
        make_duplicates("sensor_readings", make_reading(30, 50.1)), steps_df
    )
    assert_rows_equal(
        stats_df.select("value_count", "avg_value", "stddev_value"),
        [(4 * 10**10, 50.1, 0.0)],
    )


def test_pivot_supports_min_as_only_statistic(spark):
    readings_df = make_table_df(
        spark, "sensor_readings", make_reading(0, 48.0), make_reading(1, 50.0)
    )
    steps_df = flatten_steps(make_table_df(spark, "wafer_logs", log(step(0, 60))), "dt")
    stats_df = measurements.step_statistics(readings_df, steps_df)
    pivoted_df = measurements.pivot_statistics(stats_df, [PRESSURE], ["min"])
    assert pivoted_df.first()[f"{PRESSURE}_min"] == 48


def test_running_yield_subtracts_losses_and_reports_latest_anomaly(spark):
    route = [
        ("Coat", 0.0),
        ("Etch", 3.0),
        ("Expose", None),
        ("Polish", 2.0),
        ("Measure", 0.0),
    ]
    records = [
        (9 - step_id, 0, 0, at(0), step_id, step_name, "T1", 60, 94.0, loss, bool(loss))
        for step_id, (step_name, loss) in enumerate(route)
    ]
    running_yield_df = pilot.running_yield(
        make_table_df(spark, "pilot_steps", *records)
    ).orderBy("step_id")
    assert collect_rows(
        running_yield_df.select("yield_after", "failure_reason_code")
    ) == [
        (94.0, "None"),
        (91.0, "Etch_Anomaly"),
        (91.0, "Etch_Anomaly"),
        (89.0, "Polish_Anomaly"),
        (89.0, "Polish_Anomaly"),
    ]


@pytest.mark.parametrize(
    ("order", "final"), [(None, (89.0, day(1))), ("dt", (93.0, day(2)))]
)
def test_final_result_is_lowest_yield_or_latest_snapshot(spark, order, final):
    snapshots = result(NAN), result(89.0), result(89.0, on=1), result(93.0, on=2)
    final_df = select_final_results(
        make_table_df(spark, "yield_results", *snapshots), order
    )
    assert_rows_equal(
        final_df.select("final_yield_percentage", "dt", "snapshot_count"), [(*final, 4)]
    )


def test_nest_and_flatten_round_trip(spark, odd_dir):
    steps_df = spark.read.parquet(f"{odd_dir}/pilot_steps.parquet")
    flattened_df = flatten_steps(pilot.nest_logs(steps_df))
    assert_rows_equal(
        flattened_df,
        collect_rows(pilot.step_timeline(steps_df).select(*flattened_df.columns)),
    )


@pytest.mark.parametrize("operator", [pilot.step_timeline, pilot.running_yield])
def test_splitting_long_routes_into_blocks_preserves_results(
    spark, odd_dir, monkeypatch, operator
):
    # One wafer's earliest start time is in its last block; the other has only null start times.
    long_routes = [
        (
            10**6 * slot + n,
            10**6,
            slot,
            start,
            n // 9,
            f"S{n}",
            "T1",
            n,
            99.0,
            0.5,
            n % 13 == 5,
        )
        for n in range(40)
        for slot, start in [(1, at(-n) if n % 3 == 0 else None), (2, None)]
    ]
    steps_df = spark.read.parquet(f"{odd_dir}/pilot_steps.parquet")
    steps_df = steps_df.union(make_table_df(spark, "pilot_steps", *long_routes))
    expected = collect_rows(operator(steps_df))
    monkeypatch.setattr(pilot, "_BLOCK_BITS", 2)
    assert_rows_equal(operator(steps_df), expected)


def test_align_columns_matches_names_ignoring_case_and_order(spark):
    drifted_df = spark.sql(
        "SELECT 91 AS FINAL_YIELD_PERCENTAGE, 7 AS `tester.id`, 'W1' AS Wafer_Id"
    )
    aligned_df = align_columns(drifted_df, YIELD_FEED)
    assert aligned_df.schema.toNullable() == YIELD_FEED
    assert_rows_equal(aligned_df, [("W1", None, 91.0, None)])
