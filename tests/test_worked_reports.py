"""Test reports and audits on hand-computed cases: ties, nulls, duplicates and boundary values.

The feed file contents are synthetic, and some are deliberately malformed.
"""

import pytest

from tests.building import (
    NAN,
    at,
    day,
    make_delivery,
    log,
    make_reading,
    result,
    step,
    write_tables,
)
from tests.comparison import assert_rows_equal
from waferline.cli import named_queries
from waferline.fab import GAS_FLOW, PRESSURE, RF_POWER
from waferline.sources.layout import FEEDS, YIELD

HOUR, MIDNIGHT = 3600, 22 * 3600
TOOLS = [
    ("T1", "Etcher", "M1", day(-9)),
    ("T2", "Etcher", None, None),
    ("T3", None, None, None),
]
ROUTE = [(1, "Coat", 100), (3, "Etch", 100)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: named_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_process_log(start, end, *steps, wafer="W1", on=0) -> tuple:
    return wafer, "B1", at(start), at(end), list(steps), day(on)


def test_yield_csv_columns_are_resolved_from_each_file_header(run):
    csv_texts = [
        'FINAL_YIELD_PERCENTAGE,extra,wafer_id,wafer_id\r\n9e1,x," a,""b""",W9\r\n\r\n,x,,\r\n',
        "wafer_id,final_yield_percentage\nW1,NaN\nW2\nW3,1,2\nW4,-1.5",
        "unknown\nW5",
    ]
    files = [
        make_delivery(i, YIELD.file_name(day()), text)
        for i, text in enumerate(csv_texts)
    ]
    expected = [(0, ' a,"b"', None, 90.0), (0, None, None, None), (1, "W4", None, -1.5)]
    assert_rows_equal(
        run("scan_yield_csv", feed_files=files).drop("dt", "failure_reason_code"),
        expected,
    )


def test_sensor_pivot_ignores_case_but_preserves_whitespace(run):
    readings = [
        make_reading(0, 1.0, "Temp"),
        make_reading(5, 3.0, "TEMP"),
        make_reading(20, 7.0, "temp "),
    ]
    readings += [make_reading(0, NAN, "broken"), make_reading(99, 1.0, "unmatched")]
    logs = [log(step(0, 10), step(20, 30, step_id=None))]
    stats = {"temp_avg": 2.0, "temp_max": 3.0, "temp_stddev": 2**0.5}
    stats |= {"temp _avg": 7.0, "temp _max": 7.0}
    expected = [(name, 1, 1, mean) for name, mean in stats.items()]
    profile_df = run("pivot_sensor_stats", sensor_readings=readings, wafer_logs=logs)
    assert_rows_equal(profile_df, [*expected, ("temp _stddev", 0, 2, None)])


def test_unpivot_emits_three_readings_per_sample_despite_invalid_timestamps(run):
    samples = [
        (17, 0, "T1", "2025-03-09T02:00:00.5", "2025-3-9", 50.0, None, NAN),
        (0, 24, None, "2025-02-30T00:00:00", "2025-03-09", 1.0, 2.0, 3.0),
    ]
    sensors = PRESSURE, RF_POWER, GAS_FLOW
    expected = [
        (at(0.5), "T1", "W-B-1017-100", *reading, None)
        for reading in zip(sensors, samples[0][5:])
    ]
    expected += [
        (None, None, "W-B-1000-124", *reading, day())
        for reading in zip(sensors, samples[1][5:])
    ]
    assert_rows_equal(run("unpivot_sensor_samples", pilot_samples=samples), expected)


def test_sensor_feed_is_on_time_exactly_30_minutes_after_midnight(run):
    deadline, sensor_feed = MIDNIGHT + 1800, FEEDS[0]
    files = [
        make_delivery(i, feed.file_name(day()), "x", deadline + i)
        for i, feed in enumerate(FEEDS)
    ]
    files += [
        make_delivery(3, sensor_feed.file_name(day()), "again", deadline + 99),
        make_delivery(
            4, sensor_feed.file_name(day(2)), "x", deadline + 48 * HOUR + 1e-6, on=2
        ),
        make_delivery(5, YIELD.file_name(day(2)), "", on=2),
        make_delivery(6, FEEDS[2].file_name(day(1)), "another day's name", on=2),
    ]
    assert_rows_equal(
        run("feed_completeness", feed_files=files).drop("site_id"),
        [
            (day(0), True, True, True, True, at(deadline + 2), False),
            (day(1), False, False, False, False, None, True),
            (day(2), True, False, False, False, None, True),
        ],
    )


def test_lateness_counts_calendar_days(run):
    readings = [
        make_reading(0, 1.0),
        make_reading(MIDNIGHT, 1.0, on=1),
        make_reading(None, 1.0),
    ]
    readings += [make_reading(MIDNIGHT - 1, 1.0, on=1), make_reading(0, 1.0, on=3)]
    expected = [
        ("sensor_readings", *row) for row in [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)]
    ]
    lateness_df = run("feed_lateness", sensor_readings=readings, wafer_logs=[log(on=2)])
    assert_rows_equal(lateness_df, [*expected, ("wafer_logs", 2, 1, 1.0)])


def test_log_validation_counts_each_issue(run):
    within_tolerance_step = step(0, 10.999999)
    wrong_duration_step = (*step(20, 30)[:5], 9)
    flow = [within_tolerance_step, wrong_duration_step, step(29, 28, name="etch"), None]
    logs = [log(*flow, step(0, 5, step_id=9, tool="T9")), *[log(wafer=None)] * 2]
    dimensions = {"dim_equipment": TOOLS, "dim_process_steps": ROUTE}
    issues_df = run("validate_wafer_logs", wafer_logs=logs, **dimensions)
    expected_issues = [
        "wrong_duration",
        "reversed",
        "wrong_name",
        "out_of_order",
        "missing_field",
    ]
    expected = [
        ("W1", issue, 1) for issue in [*expected_issues, "unknown_tool", "unknown_step"]
    ]
    assert_rows_equal(
        issues_df.drop("dt"), [*expected, (None, "no_wafer", 2), (None, "no_flow", 2)]
    )


def test_readings_are_classified_by_first_matching_rule(run):
    logs = [log(step(0, 10), step(10, 20)), log(wafer="W2")]
    readings = [
        make_reading(10, 1.0),
        make_reading(10, 1.0),
        make_reading(20, 1.0, on=1),
        make_reading(20.000001, 1.0),
    ]
    readings += [
        make_reading(5, 1.0, wafer=wafer) for wafer in ("W2", "W3", "W4", None)
    ]
    assert_rows_equal(
        run("unmatched_readings", sensor_readings=readings, wafer_logs=logs).drop(
            "equipment_id"
        ),
        [
            (day(0), "matched", 2, 1),
            (day(1), "other_day", 1, 1),
            (day(0), "outside_step", 1, 1),
            (day(0), "other_tool", 1, 1),
            (day(0), "no_log", 2, 2),
            (day(0), "missing_key", 1, 0),
        ],
    )


def test_reconciliation_precedence_is_incomplete_then_conflict_then_duplicate(run):
    wafers = ["ok", "repeated", "conflict", "incomplete"]
    results = [result(90.0, wafer=wafer, batch=None) for wafer in wafers]
    results += [result(90.0, wafer="repeated"), result(90.0, wafer=None)]
    results += [result(90.0, wafer=wafer, batch="B2", on=4) for wafer in wafers[2:]]
    reconciled_df = run(
        "reconcile_wafer_feeds",
        sensor_readings=[
            make_reading(0, 1.0, wafer=wafer, on=-1) for wafer in wafers[:3]
        ],
        wafer_logs=[log(wafer=wafer) for wafer in wafers],
        yield_results=results,
    )
    metrics = [
        (1, 1, 1, 1, -1, 0),
        (1, 1, 2, 1, -1, 0),
        (1, 1, 2, 2, -1, 4),
        (0, 1, 2, 2, 0, 4),
    ]
    expected = [
        (w, *m[:4], day(m[4]), day(m[5]), w)
        for w, m in zip(wafers, metrics, strict=True)
    ]
    assert_rows_equal(reconciled_df, expected)


def test_rolling_yield_spans_seven_calendar_days_weighted_by_wafer_count(run):
    results = [
        result(100.0),
        result(80.0),
        result(0.0, wafer="W2"),
        result(100.1, wafer="W3"),
    ]
    results += [result(70.0, on=6), result(90.0, on=7), result(NAN, on=8)]
    assert_rows_equal(
        run("daily_yield_trend", yield_results=results),
        [
            (day(0), 2, 40.0, 0.0, 40.0, None, 40.0),
            (day(6), 1, 70.0, 70.0, 70.0, None, 50.0),
            (day(7), 1, 90.0, 90.0, 90.0, 70.0, 80.0),
        ],
    )


def test_batch_summary_breaks_worst_wafer_ties_by_smallest_id(run):
    results = [
        result(80.0, None, "b"),
        result(80.0, wafer="Z"),
        result(95.0, "x", "Z", on=2),
    ]
    results += [result(-1.0, "x", "b", on=5), result(60.0, "none", "b", "B2")]
    expected = [
        ("B1", 2, 1, 80.0, 0.0, 80.0, "Z", day(2)),
        ("B2", 1, 1, 60.0, None, 60.0, "b", day(0)),
    ]
    assert_rows_equal(run("batch_yield_summary", yield_results=results), expected)


def test_outliers_require_min_batch_size_and_yield_strictly_below_limit(run):
    batches = {"five": [50, 89, 90, 91, 92], "four": [50, 90, 91, 92], "flat": [90] * 5}
    results = [
        result(float(value), wafer=f"W{i}", batch=batch)
        for batch, values in batches.items()
        for i, value in enumerate(values)
    ]
    expected = [("five", "W0", 50.0, 90.0, 90 - 3 * 1.4826, 5)]
    assert_rows_equal(run("low_yield_outliers", yield_results=results * 2), expected)


def test_pareto_breaks_ties_by_reason_and_treats_gains_as_zero_loss(run):
    results = [result(90.0), result(80.0, "b", "W2"), result(80.0, "c", "W2")]
    results += [
        result(80.0, "a", "W3"),
        result(99.0, "a", "W4"),
        result(1.0, None, "W4"),
    ]
    expected = [("a", 2, 89.5, 10.0, 1, 0.5), ("b", 1, 80.0, 10.0, 2, 1.0)]
    assert_rows_equal(run("failure_loss_pareto", yield_results=results), expected)


def test_rollup_counts_each_wafer_once_per_grain(run):
    logs = [
        log(step(0, 1), step(0, 1, tool="T2")),
        log(step(0, 1, tool="T3"), wafer="W2"),
    ]
    results = [result(95.0), result(90.0, on=1), result(70.0, wafer="W2", on=1)]
    results.append(result(5.0, wafer="never logged"))
    w1_metrics = (1, 90.0, 90.0)
    w2_metrics = (1, 70.0, 70.0)
    assert_rows_equal(
        run(
            "yield_rollup", wafer_logs=logs, yield_results=results, dim_equipment=TOOLS
        ),
        [
            *[("tool", day(-6), "Etcher", tool, *w1_metrics) for tool in ("T1", "T2")],
            ("type", day(-6), "Etcher", None, *w1_metrics),
            ("week", day(-6), None, None, *w1_metrics),
            ("tool", day(1), None, "T3", *w2_metrics),
            *[(grain, day(1), None, None, *w2_metrics) for grain in ("type", "week")],
            ("all", None, None, None, 2, 80.0, 70.0),
        ],
    )


def test_tool_pair_yield_is_compared_with_additive_baseline(run):
    yield_by_route = {"AX": 60.0, "AY": 90.0, "BX": 90.0}
    logs = [
        log(step(0, 1, 1, tool=a), step(0, 1, 2, tool=b), wafer=a + b)
        for a, b in yield_by_route
    ]
    results = [result(value, wafer=wafer) for wafer, value in yield_by_route.items()]
    expected = [(1, "A", 2, "X", 1, 60.0, 70.0)]
    expected += [(1, a, 2, b, 1, 90.0, 85.0) for a, b in ("AY", "BX")]
    assert_rows_equal(
        run("tool_pair_yield", wafer_logs=logs * 2, yield_results=results), expected
    )


def test_tool_model_is_effective_from_update_timestamp(run):
    updates = [
        (update_id, at(10), model, "Etcher", "T1")
        for update_id, model in ((1, "lost"), (2, "M2"))
    ]
    updates.append((0, at(20), None, "Etcher", "T1"))
    start_times = 9.999999, 10, 19, 20
    by_model_df = run(
        "yield_by_tool_model",
        wafer_logs=[log(step(start, 30), wafer=str(start)) for start in start_times],
        yield_results=[
            result(float(round(start)), wafer=str(start)) for start in start_times
        ],
        dim_equipment=TOOLS,
        equipment_updates=updates,
    )
    assert_rows_equal(
        by_model_df.drop("equipment_id"),
        [
            ("M1", 1, 10.0, at(9.999999), at(9.999999)),
            ("M2", 2, 14.5, at(10), at(19)),
            (None, 1, 20.0, at(20), at(20)),
        ],
    )


def test_correlation_requires_three_wafers_and_nonzero_variance(run):
    value_by_wafer = {"W1": 1.0, "W2": 2.0, "W3": 3.0}
    readings = [
        make_reading(5, value, wafer=wafer) for wafer, value in value_by_wafer.items()
    ]
    readings += [
        make_reading(5, value_by_wafer[wafer], RF_POWER, wafer)
        for wafer in ("W1", "W2")
    ]
    correlation_df = run(
        "parameter_yield_correlation",
        sensor_readings=readings,
        wafer_logs=[log(step(0, 10), wafer=wafer) for wafer in value_by_wafer],
        yield_results=[
            result(100 - 2 * value, wafer=wafer)
            for wafer, value in value_by_wafer.items()
        ],
    )
    undefined_rows = [
        ("duration", 3, None, None, None),
        (RF_POWER, 2, None, None, None),
    ]
    assert_rows_equal(
        correlation_df.drop("step_id"),
        [(PRESSURE, 3, -1.0, -2.0, 100.0), *undefined_rows],
    )


def test_process_window_bins_include_lower_bound(run):
    logs = [log(step(0, 10), step(100, 119.9), step(200, 209.9), step(300, 310))]
    readings = [
        make_reading(0, 50.4999999),
        make_reading(100, 50.9),
        make_reading(200, -0.1),
    ]
    inputs = {
        "sensor_readings": readings,
        "wafer_logs": logs,
        "yield_results": [result(9.0)],
    }
    process_window_df = run("etch_process_window", **inputs)
    assert_rows_equal(
        process_window_df, [(50.5, 10, 2, 1, 9.0, 9.0), (-0.5, 0, 1, 1, 9.0, 9.0)]
    )


def test_duration_exactly_ten_percent_off_target_is_within_tolerance(run):
    flow = [
        *[step(0, duration) for duration in (0, 89, 90, 100, 110, 111)],
        step(0, 7, step_id=9),
    ]
    logs = [log(*flow), log(*flow, on=1)]
    expected = [
        (3, "T1", 100, 5, 100.0, 110.8, 1, 1),
        (9, "T1", None, 1, 7.0, 7.0, None, None),
    ]
    assert_rows_equal(
        run("step_duration_vs_target", wafer_logs=logs, dim_process_steps=ROUTE),
        expected,
    )


def test_overlapping_steps_count_as_moves_but_are_excluded_from_queue_times(run):
    logs = [log(step(10 + wait, 99), step(0, 10, 1)) for wait in (-1, 0, 0.5, 4, 9)]
    expected = [(1, 3, "T1", 5, 1, 3.375, 2.25, 9.0)]
    assert_rows_equal(run("step_queue_times", wafer_logs=logs * 2), expected)


def test_wafers_are_binned_by_max_queue_time(run):
    no_wait_steps = step(0, 10, 1), step(10, 20)
    logs = [log(*no_wait_steps, wafer=wafer) for wafer in ("W1", "W2", "W3")]
    logs.append(log(step(0, 10, 1), step(10**6, 10**6 + 1), wafer="W3"))
    results = [result(88.0), result(92.0, wafer="W2"), result(50.0, wafer="W3")]
    queue_yield_df = run("queue_time_yield", wafer_logs=logs, yield_results=results)
    actual_df = queue_yield_df.selectExpr(
        "wait_from_sec > 0", "wafer_count", "avg_yield", "standard_error"
    )
    assert_rows_equal(actual_df, [(False, 2, 90.0, 2.0), (True, 1, 50.0, None)])


def test_cycle_time_is_grouped_by_end_date(run):
    logs = [
        make_process_log(0, 100, step(0, 50), step(9, 0), on=day_offset)
        for day_offset in (0, 1)
    ]
    logs += [
        make_process_log(0, 200, wafer=None),
        make_process_log(0, MIDNIGHT),
        make_process_log(5, 4),
    ]
    next_day_row = day(1), 1, 79200.0, 79200.0, 0.0, None
    expected = [(day(0), 2, 150.0, 190.0, 25.0, 6.0), next_day_row]
    assert_rows_equal(run("wafer_cycle_time", wafer_logs=logs), expected)


def test_route_steps_are_ordered_by_time_then_position(run):
    standard = [step(5, 6), step(0, 1, 1)]
    reworked = [step(0, 1), step(0, 1, 9), step(2, 3)]
    logs = [log(*standard), log(*standard, batch="B2"), log(*standard, wafer="W2")]
    logs += [log(*reworked, wafer="W3"), log(None, wafer="W2")]
    results = [result(90.0), result(80.0, wafer="W2")]
    assert_rows_equal(
        run(
            "route_variants",
            wafer_logs=logs,
            yield_results=results,
            dim_process_steps=ROUTE,
        ),
        [
            ("1>3", 3, True, 0, 0, 85.0),
            ("3>9>3", 1, False, 1, 1, None),
            ("", 1, False, 0, 2, 80.0),
        ],
    )


def test_work_in_progress_includes_idle_hours(run):
    logs = [
        make_process_log(0, 3 * HOUR),
        make_process_log(0, 3 * HOUR, on=1),
        make_process_log(HOUR - 1, HOUR, wafer="W2"),
    ]
    hourly_counts = [(2, 0, 2), (0, 1, 1), (0, 0, 1), (0, 1, 0)]
    expected = [(at(hour * HOUR), *counts) for hour, counts in enumerate(hourly_counts)]
    assert_rows_equal(run("hourly_work_in_progress", wafer_logs=logs), expected)


def test_tool_reliability_treats_simultaneous_failures_as_one_event(run):
    start_times = {"W1": 0, "W2": 0, "W3": HOUR, "W4": 4 * HOUR, "sound": 2 * HOUR}
    logs = [
        log(step(start, start + 9), wafer=wafer) for wafer, start in start_times.items()
    ]
    logs.append(log(step(0, 9, 1, "Coat", "T2")))
    results = [result(50.0, "Etch_Anomaly", wafer) for wafer in list(start_times)[:4]]
    report_df = run("tool_reliability", wafer_logs=logs, yield_results=results)
    assert_rows_equal(
        report_df, [("T1", 5, 4, 0.8, 2.0, 2.0), ("T2", 1, 0, 0.0, None, None)]
    )


def test_drift_does_not_alarm_at_limit_or_reset_after_gaps(run):
    readings = [
        make_reading(0, 52.0),
        make_reading(HOUR - 1, 53.0),
        make_reading(9 * HOUR, 51.0),
        make_reading(9, NAN),
    ]
    expected = [(at(0), 2, 52.5, 50.5, False), (at(9 * HOUR), 1, 51.0, 50.6, True)]
    alarms_df = run("sensor_drift_alarms", sensor_readings=readings)
    assert_rows_equal(alarms_df.drop("equipment_id", "sensor_name"), expected)


def test_stuck_sensor_detection_requires_five_distinct_timestamps(run):
    readings = [make_reading(second, 50.0) for second in (0, 10, 20, 30, 100)]
    readings += [
        make_reading(second, 9.0, RF_POWER) for second in (60.5, 70, 80, 90, 90)
    ]
    coverage_df = run(
        "sensor_coverage", sensor_readings=readings, wafer_logs=[log(step(0, 100))] * 2
    )
    expected = [
        (PRESSURE, 1, 0, 1, 70.0),
        (RF_POWER, 1, 0, 0, 60.5),
        (GAS_FLOW, 1, 1, 0, 100.0),
    ]
    assert_rows_equal(coverage_df.drop("equipment_id", "start_date"), expected)


def test_reading_at_step_end_is_assigned_to_last_phase(run):
    logs = [
        log(step(0, 100)),
        log(step(0, 10), wafer="W2"),
        log(step(5, 5), wafer="W3"),
    ]
    readings = [make_reading(90, 50.0), make_reading(89.999999, 7.0)]
    readings += [make_reading(10, 54.0, wafer="W2"), make_reading(5, 99.0, wafer="W3")]
    deviations_df = run(
        "golden_trace_deviation", sensor_readings=readings, wafer_logs=logs
    )
    actual_df = deviations_df.select(
        "wafer_id", "reading_count", "rms_deviation", "max_deviation"
    )
    assert_rows_equal(actual_df, [("W1", 2, 2**0.5, 2.0), ("W2", 1, 2.0, 2.0)])


def test_variance_is_decomposed_by_tool_day_and_pass(run):
    cases = [(tool, hour) for tool in ("T1", "T2") for hour in (0, 1, 30, 31)]
    logs = [log(step(hour * HOUR, hour * HOUR + 9, tool=tool)) for tool, hour in cases]
    readings = [
        make_reading(hour * HOUR, 4.0 * i + offset, tool=tool)
        for i, (tool, hour) in enumerate(cases)
        for offset in (0, 2)
    ]
    readings += [make_reading(0, 1000.1, RF_POWER)] * 7
    variance_df = run(
        "sensor_variation_sources", sensor_readings=readings, wafer_logs=logs
    )
    expected = [
        (3, PRESSURE, 16, 85.0, 21.0, 5.0, 1.0),
        (3, RF_POWER, 7, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(variance_df, expected)


def test_readings_are_repaired_only_when_unambiguous(run):
    logs = [log(step(0, 100), step(2 * HOUR, 2 * HOUR + 50), step(0, 9, tool="x"))]
    logs.append(
        log(step(90, 200), step(0, 9, tool="X "), step(260 + HOUR, 4000), wafer="W2")
    )
    cases = [
        (
            make_reading(5, 1.0, " pressure_torr", None, "t1 "),
            make_reading(5, 1.0),
            True,
            True,
            False,
        ),
        (make_reading(5, 2.0, tool="X"), None, False, False, False),
        (make_reading(95, 3.0, wafer=None), None, False, False, False),
        (make_reading(HOUR + 100, 4.0), make_reading(100, 4.0), False, False, True),
        (make_reading(HOUR + 50, 5.0), None, False, False, False),
        (make_reading(260, 6.0, wafer="W2"), None, False, False, False),
        (
            make_reading(260.5, 7.0, wafer="W2"),
            make_reading(3860.5, 7.0, wafer="W2"),
            False,
            False,
            True,
        ),
    ]
    readings = [case[0] for case in cases] * 2
    expected = [
        (*(repaired or original), *flags) for original, repaired, *flags in cases
    ] * 2
    assert_rows_equal(
        run("repair_sensor_readings", sensor_readings=readings, wafer_logs=logs),
        expected,
    )


def test_dimension_change_log_compares_with_last_valid_snapshot(run):
    csv_texts = [
        "1,Old,5\n+01,Coat,05\n,No id,1",
        "1,Coat,bad",
        "1,Coat,5",
        "1,Coat,\n2,,7",
        "2,,7",
    ]
    files = [
        make_delivery(9 - second, "dim_process_steps.csv", f"header\n{text}", second)
        for second, text in enumerate(csv_texts)
    ]
    assert_rows_equal(
        run("dimension_change_log", feed_files=files).drop(
            "site_id", "file_name", "delivered_at"
        ),
        [
            (9, "1", "step_name", "added", None, "Coat"),
            (9, "1", "target_duration_sec", "added", None, "5"),
            (6, "1", "target_duration_sec", "changed", "5", None),
            (6, "2", "step_name", "added", None, None),
            (6, "2", "target_duration_sec", "added", None, "7"),
            (5, "1", "step_name", "removed", "Coat", None),
            (5, "1", "target_duration_sec", "removed", None, None),
        ],
    )
