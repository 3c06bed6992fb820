"""Test iterative and approximate analyses against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from tests.building import make_table_df, log, make_reading, step, write_tables
from tests.comparison import assert_rows_equal, duckdb_rows, collect_rows
from waferline.fab import TOLERANCE
from waferline.operators.duckdb_sql import (
    ETCH_SIGNATURES,
    IS_MAIN_SENSOR,
    WITH_WAFER_YIELDS,
)
from waferline.operators.queries import sensor_step_stats
from waferline.sensors import clipping, drift, queries
from waferline.yields.queries import sample_scatter_points

VALID_READING_FILTER = (
    "equipment_id IS NOT NULL AND sensor_name IS NOT NULL AND isfinite(sensor_value)"
)
SENSOR_VALUES_SQL = f"SELECT equipment_id, sensor_name, list(sensor_value) FROM sensor_readings WHERE {VALID_READING_FILTER}"


def test_stuck_sensor_has_zero_stddev_regardless_of_partitioning(spark, tmp_path):
    tools = [f"T{count}" for count in range(2, 60)]
    readings = [
        make_reading(0, 50.1, tool=tool) for tool in tools for _ in range(int(tool[1:]))
    ]
    logs = [log(*[step(0, 1, tool=tool) for tool in tools])]
    data_dir = write_tables(tmp_path, sensor_readings=readings, wafer_logs=logs)
    capability_df = queries.process_capability(spark, data_dir)
    assert set(collect_rows(capability_df.select("stddev_value", "pp", "ppk"))) == {
        (0, None, None)
    }
    assert set(
        collect_rows(sensor_step_stats(spark, data_dir).select("stddev_value"))
    ) == {(0,)}


def clip(values: list[float], max_rounds: int = 30) -> tuple:
    inliers, rounds = np.array(values), 0
    while rounds < max_rounds and len(inliers) > 1:
        within_limits = (
            np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
        )
        if within_limits.all():
            break
        inliers, rounds = inliers[within_limits], rounds + 1
    limits = [
        inliers.mean() + z_score * inliers.std(ddof=1) if len(inliers) > 1 else None
        for z_score in (-3, 3)
    ]
    return len(values), len(inliers), rounds, inliers.mean(), *limits


def test_clipped_limits(spark, data_dir):
    groups = duckdb_rows(
        data_dir, f"{SENSOR_VALUES_SQL} AND {IS_MAIN_SENSOR} GROUP BY ALL"
    )
    expected = [(tool, sensor, *clip(values)) for tool, sensor, values in groups]
    assert_rows_equal(queries.clipped_control_limits(spark, data_dir), expected)


@pytest.mark.parametrize("max_rounds", [30, 2])
def test_sigma_clipping_removes_outliers_iteratively(spark, max_rounds):
    groups = {
        "peeled": [49.0, 51.0] * 20 + [1e2, 1e4, 1e6],
        "flat": [50.1] * 9,
        "single": [50.0],
    }
    rows = [
        make_reading(0, value, tool=tool)
        for tool, values in groups.items()
        for value in values
    ]
    readings_df = make_table_df(spark, "sensor_readings", *rows)
    limits_df = clipping.compute_clipped_limits(readings_df, max_rounds)
    expected = [(tool, *clip(values, max_rounds)) for tool, values in groups.items()]
    assert_rows_equal(limits_df.drop("sensor_name"), expected)


def reference_segmentation(
    hours: list, levels: np.ndarray, threshold: float
) -> list[tuple]:
    costs = {
        split: levels[:split].var() * split
        + levels[split:].var() * (len(levels) - split)
        for split in range(6, len(levels) - 5)
    }
    min_cost = min(costs.values(), default=0)
    split = next(
        (split for split, cost in costs.items() if cost <= min_cost + 1e-9), None
    )
    if (
        split is None
        or abs(levels[:split].mean() - levels[split:].mean()) <= threshold + 1e-9
    ):
        return [(hours[0], hours[-1], len(hours), levels.mean())]
    segments = slice(split), slice(split, None)
    return [
        period
        for segment in segments
        for period in reference_segmentation(hours[segment], levels[segment], threshold)
    ]


def test_change_points(spark, data_dir):
    hourly_series_sql = f"""
        SELECT equipment_id, sensor_name, list(hour ORDER BY hour), list(level ORDER BY hour)
        FROM (
            SELECT equipment_id, sensor_name, date_trunc('hour', reading_time) AS hour,
                median(sensor_value) AS level
            FROM sensor_readings WHERE {VALID_READING_FILTER} AND {IS_MAIN_SENSOR} GROUP BY ALL
        )
        WHERE hour IS NOT NULL GROUP BY ALL
    """
    expected = [
        (tool, sensor, *period)
        for tool, sensor, hours, levels in duckdb_rows(data_dir, hourly_series_sql)
        for period in reference_segmentation(
            hours, np.array(levels), TOLERANCE[sensor] / 4
        )
    ]
    assert_rows_equal(queries.sensor_change_points(spark, data_dir), expected)


def test_detects_level_shift_and_return_to_baseline(spark):
    levels = [50.0] * 6 + [52.0] * 8 + [50.0] * 7 + [50.2] * 6
    rows = [make_reading(7200 * hour, level) for hour, level in enumerate(levels)]
    periods_df = drift.detect_change_points(
        make_table_df(spark, "sensor_readings", *rows)
    ).orderBy("first_hour")
    assert [period.hour_count for period in periods_df.collect()] == [6, 8, 13]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = {
        row[:2]: row[2]
        for row in duckdb_rows(data_dir, f"{SENSOR_VALUES_SQL} GROUP BY ALL")
    }
    rows = collect_rows(queries.approx_sensor_quantiles(spark, data_dir))
    for tool, sensor, count, *estimates in rows:
        values = np.array(groups.pop((tool, sensor)))
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1
    assert not groups


def test_approx_wafer_counts_are_within_five_percent(spark, data_dir):
    daily_wafers_sql = """
        SELECT equipment_id, dt, list(wafer_id) FROM sensor_readings
        WHERE equipment_id IS NOT NULL AND wafer_id IS NOT NULL GROUP BY ALL
    """
    wafers_by_tool_day = {
        (tool, dt.toordinal()): ids
        for tool, dt, ids in duckdb_rows(data_dir, daily_wafers_sql)
    }
    estimates = collect_rows(queries.approx_distinct_wafers(spark, data_dir))
    assert len(estimates) == len(wafers_by_tool_day)
    for tool, dt, count, daily_estimate, weekly_estimate in estimates:
        recent_wafers = [
            wafers_by_tool_day.get((tool, dt.toordinal() - days_ago), [])
            for days_ago in range(7)
        ]
        assert count == len(recent_wafers[0])
        assert daily_estimate == pytest.approx(
            len(set(recent_wafers[0])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(
            len(set().union(*recent_wafers)), rel=0.05, abs=2
        )


def test_scatter_sample_is_stratified_by_yield_band(spark, data_dir):
    points_sql = f"""
        WITH {WITH_WAFER_YIELDS}
        SELECT wafer_id, wafer_yield, pressure FROM ({ETCH_SIGNATURES})
        JOIN wafer_yields USING (wafer_id) WHERE pressure IS NOT NULL
    """
    bands = defaultdict(dict)
    for wafer, wafer_yield, pressure in duckdb_rows(data_dir, points_sql):
        bands[int(wafer_yield // 5 * 5)][wafer] = wafer_yield, pressure

    sample = collect_rows(sample_scatter_points(spark, data_dir))
    assert {row[0] for row in sample} == set(bands)
    for band, population in bands.items():
        band_sample = sorted(row[1:] for row in sample if row[0] == band)
        sample_size = min(50, len(population))
        expected = [
            (rank, wafer, *population[wafer], len(population) / sample_size)
            for rank, wafer in enumerate(
                dict.fromkeys(row[1] for row in band_sample), 1
            )
        ]
        assert len(expected) == sample_size
        assert_rows_equal(band_sample, expected)
        population_mean = np.mean(
            [wafer_yield for wafer_yield, _ in population.values()]
        )
        assert np.mean([row[2] for row in band_sample]) == pytest.approx(
            population_mean, abs=5 / 50
        )
    assert_rows_equal(sample_scatter_points(spark, data_dir), sample)
