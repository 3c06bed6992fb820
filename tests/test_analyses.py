"""Test flow and trace analyses on hand-computed cases that span time bucket boundaries."""

import pytest

from tests.building import at, day, make_table_df, log, make_reading, result, step
from tests.comparison import assert_rows_equal, collect_rows
from waferline.fab import RF_POWER
from waferline.flow import exposure, incidents, load, reliability
from waferline.sensors import control, excursions, matching, thresholds, traces
from waferline.yields import tools

HOUR, MIDNIGHT = 3600, 22 * 3600


@pytest.fixture
def readings(spark):
    return lambda *rows: make_table_df(spark, "sensor_readings", *rows)


@pytest.fixture
def logs(spark):
    return lambda *rows: make_table_df(spark, "wafer_logs", *rows)


@pytest.fixture
def results(spark):
    return lambda *rows: make_table_df(spark, "yield_results", *rows)


def test_utilization_merges_overlapping_passes_and_splits_at_midnight(logs):
    intervals = [(0, 100), (50, 150), (150, 160), (MIDNIGHT - 10, MIDNIGHT + 5.5)]
    utilization = load.tool_utilization(
        logs(log(*[step(*interval) for interval in intervals]))
    )
    actual = utilization.select("work_date", "pass_count", "busy_sec", "peak_passes")
    assert_rows_equal(actual, [(day(0), 4, 170.0, 2), (day(1), 1, 5.5, 1)])


def test_excursion_ends_at_normal_sample_or_gap_but_not_hour_boundary(readings):
    pressures = {-30: 60.0, 30: 70.0, 40: 51.0, 50: 55.0, 110.5: 56.0}
    rows = [make_reading(HOUR + second, value) for second, value in pressures.items()]
    excursions_df = excursions.detect_pressure_excursions(
        readings(*rows, make_reading(HOUR, 800.0, RF_POWER))
    )
    actual = excursions_df.select("sample_count", "peak_pressure", "min_power")
    assert_rows_equal(actual, [(2, 70.0, 800.0), (1, 55.0, None), (1, 56.0, None)])


def test_counts_spikes_in_30_minute_lookback_excluding_pass_start(readings, logs):
    spikes = [
        make_reading(second, 60.0, wafer=None)
        for second in (1999, 2000, 2000, 3799, 3800)
    ]
    at_risk = exposure.wafers_at_risk(readings(*spikes), logs(log(step(3800, 3900))))
    assert_rows_equal(at_risk.select("last_spike_time", "spike_count"), [(at(3799), 2)])


def test_contamination_propagates_through_wafers_up_to_three_hops(logs, results):
    first_tool_logs = [
        log(step(HOUR * i, HOUR * i + 9), wafer=f"W{i}") for i in range(6)
    ]
    second_tool_logs = [
        log(step(9 * HOUR + i, 10 * HOUR, 4, "Polish", "T2"), wafer=wafer)
        for i, wafer in enumerate(["W3", "W0", "W9"])
    ]
    spread = exposure.contamination_spread(
        logs(*first_tool_logs, *second_tool_logs),
        results(result(80.0, "Etch_Anomaly", "W1")),
    )
    expected = [("W1", 0, 1), ("W2", 1, 1), ("W3", 2, 2), ("W4", 3, 1), ("W0", 3, 1)]
    assert_rows_equal(spread.drop("first_exposed"), expected)


def test_incidents_link_failures_transitively_by_tool_and_batch(logs, results):
    failures = {
        "D": (0, "B1"),
        "C": (1800, "B2"),
        "A": (90_000, "B2"),
        "B": (3600.000001, "B3"),
    }
    actual = incidents.failure_incidents(
        logs(
            *[
                log(step(t, t), wafer=wafer, batch=batch)
                for wafer, (t, batch) in failures.items()
            ]
        ),
        results(*[result(80.0, "Etch_Anomaly", wafer) for wafer in failures]),
    )
    assert_rows_equal(
        actual, [("A", "A", 3), ("C", "A", 3), ("D", "A", 3), ("B", "B", 1)]
    )


def test_tool_is_idle_only_when_no_pass_is_running(logs, results):
    intervals = {
        "W1": (0, 5000),
        "W2": (10, 20),
        "W3": (4000, 4100),
        "W4": (5600, 5700),
    }
    effect = reliability.idle_effect(
        logs(
            *[
                log(step(*interval), wafer=wafer)
                for wafer, interval in intervals.items()
            ]
        ),
        results(result(80.0, "Etch_Anomaly", "W4"), result(80.0, "Coat_Anomaly", "W2")),
    )
    actual = effect.select("idle_from_sec", "pass_count", "blamed_count")
    assert_rows_equal(actual, [(None, 1, 0), (0, 2, 0), (600, 1, 1)])


def test_optimal_threshold_accepts_false_alarm_to_detect_all_failures(
    readings, logs, results
):
    peaks = {
        "A": 50.5,
        "B": 49.0,
        "C": 51.0,
        "D": 70.0,
        "failed 1": 55.0,
        "failed 2": 80.0,
    }
    thresholds_df = thresholds.compute_alarm_thresholds(
        readings(
            *[make_reading(0, peak, wafer=wafer) for wafer, peak in peaks.items()]
        ),
        logs(*[log(step(0, 1), wafer=wafer) for wafer in peaks]),
        results(
            *[
                result(80.0, "Etch_Anomaly", wafer)
                for wafer in peaks
                if "failed" in wafer
            ]
        ),
    )
    assert_rows_equal(
        thresholds_df.drop("step_id", "sensor_name"), [(2, 4, 1.0, 1.0, 0.25)]
    )


def test_control_chart_flags_run_from_eighth_point(readings, logs):
    levels = [49.0] * 7 + [50.0] + [49.0] * 2 + [51.0] * 9
    chart = control.build_control_chart(
        readings(*[make_reading(1000 * i, level) for i, level in enumerate(levels)]),
        logs(log(*[step(1000 * i, 1000 * i) for i in range(len(levels))])),
    )
    assert_rows_equal(
        chart.filter("in_run").select("start_time"), [(at(17_000),), (at(18_000),)]
    )


def test_trend_fits_linear_trace_regardless_of_sample_spacing(readings, logs):
    long_trace = [
        make_reading(second, 50 + second / 100) for second in (0, 590, 610, 4000)
    ]
    short_trace = [
        make_reading(3000, 75.0, "brief"),
        make_reading(3000.000001, 49.0, "brief"),
    ]
    shapes = traces.summarize_trace_shapes(
        readings(*long_trace, *short_trace), logs(log(step(0, 5000)))
    )
    actual = shapes.select("weighted_avg", "trend_start", "trend_end", "max_jump")
    assert_rows_equal(actual, [(70.0, 50.0, 90.0, 33.9), (62.0, 75.0, 49.0, 26.0)])


def test_resampling_forward_fills_hours_without_readings(readings, logs):
    rows = (
        make_reading(-1, 1.0),
        make_reading(15, 49.0),
        make_reading(15, 50.0),
        make_reading(90_000.000001, 2.0),
    )
    resampled_df = traces.resample_traces(
        readings(*rows), logs(log(step(0, 90_010)))
    ).orderBy("offset_sec")
    assert collect_rows(resampled_df.select("pressure")) == [(None,)] + [(50.0,)] * 6000


def test_peer_comparison_distinguishes_tools_within_one_value_bin(spark, readings):
    values = {"T1": [1, 2, 3, 6], "T2": [4, 5], "T3": [6, 7, 8]}
    rows = [
        make_reading(0, 50 + n / 1024, tool=tool)
        for tool in values
        for n in values[tool]
    ]
    equipment = make_table_df(
        spark, "dim_equipment", *[(tool, "Etcher", None, None) for tool in values]
    )
    t1_comparison = matching.compare_tools_to_peers(readings(*rows), equipment).filter(
        "equipment_id = 'T1'"
    )
    actual = t1_comparison.select("median_value", "peer_median", "ks_distance")
    assert_rows_equal(actual, [(50 + 2.5 / 1024, 50 + 6 / 1024, 0.75)])


def test_t_score_is_null_when_both_groups_have_zero_variance(logs, results):
    wafers = [(f"{tool}-{i}", tool) for tool in ("T1", "T2") for i in range(7)]
    scores = tools.compute_tool_commonality(
        logs(*[log(step(0, 1, tool=tool), wafer=wafer) for wafer, tool in wafers]),
        results(
            *[
                result(90.1 if tool == "T1" else 80.7, wafer=wafer)
                for wafer, tool in wafers
            ]
        ),
    )
    assert_rows_equal(
        scores.select("other_wafers", "t_score", "is_suspect"), [(7, None, False)] * 2
    )
