"""Tests that models match closed-form solutions and are accurate on held-out wafers."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_table_df, log, make_reading, result, step
from tests.comparison import assert_rows_equal, duckdb_rows, collect_rows
from waferline.fab import MAIN_SENSORS, TOLERANCE
from waferline.models import attribution, linear, prediction, queries, tool_faults
from waferline.models.factors import wafer_factors
from waferline.operators import duckdb_sql as sql
from waferline.sources.tables import FEED_TABLES, tables

SCALES = np.array(list(TOLERANCE.values()))


def load_sensor_signatures(data_dir: str) -> dict[str, np.ndarray]:
    rows = duckdb_rows(data_dir, sql.ETCH_SIGNATURES)
    return {wafer: np.array(means) for wafer, *means in rows if None not in means}


def reference_ridge_regression(wafers: list[tuple[float, list[str]]]) -> list[tuple]:
    tools = sorted({tool for _, wafer_tools in wafers for tool in wafer_tools})
    design_matrix = np.array(
        [[tool in wafer_tools for tool in tools] for _, wafer_tools in wafers], float
    )
    yields = np.array([wafer_yield for wafer_yield, _ in wafers])
    gram_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(tools))
    adjusted_yields = yields.mean() + np.linalg.solve(
        gram_matrix, design_matrix.T @ (yields - yields.mean())
    )
    return [
        (
            tool,
            int(indicator.sum()),
            np.average(yields, weights=indicator),
            adjusted_yield,
        )
        for tool, indicator, adjusted_yield in zip(
            tools, design_matrix.T, adjusted_yields, strict=True
        )
    ]


def test_tool_effects_match_closed_form_ridge_regression(spark, data_dir):
    wafers_sql = f"""
        WITH {sql.WITH_STEPS}, {sql.WITH_WAFER_YIELDS}
        SELECT wafer_yield, list(equipment_id) FROM steps JOIN wafer_yields USING (wafer_id)
        WHERE equipment_id IS NOT NULL GROUP BY wafer_id, wafer_yield
    """
    assert_rows_equal(
        queries.tool_yield_effects(spark, data_dir),
        reference_ridge_regression(duckdb_rows(data_dir, wafers_sql)),
    )


@pytest.mark.parametrize("direct_limit", [0, 4096], ids=["iterative", "direct"])
def test_effect_is_estimated_for_tool_used_by_all_wafers(
    spark, monkeypatch, direct_limit
):
    monkeypatch.setattr(linear, "_NORMAL_EQUATION_LIMIT", direct_limit)
    wafers = [(90.0, "AB"), (70.0, "AC"), (95.0, "AB"), (60.0, "ABC")]
    logs = [
        log(*[step(0, 1, tool=tool) for tool in tools], wafer=str(wafer_yield))
        for wafer_yield, tools in wafers
    ]
    results = [result(wafer_yield, wafer=str(wafer_yield)) for wafer_yield, _ in wafers]
    effects_df = attribution.estimate_tool_effects(
        make_table_df(spark, "wafer_logs", *logs),
        make_table_df(spark, "yield_results", *results),
    )
    assert_rows_equal(effects_df, reference_ridge_regression(wafers))


def test_fault_scores_are_squared_mahalanobis_distances(spark, data_dir):
    means_sql = ", ".join(
        f"avg(sensor_value) FILTER (sensor_name = '{name}')" for name in MAIN_SENSORS
    )
    vectors_sql = f"""
        WITH {sql.WITH_PASS_READINGS}
        SELECT {sql.PASS_KEY}, wafer_id IN (
            SELECT wafer_id FROM yield_results WHERE wafer_id IS NOT NULL GROUP BY wafer_id
            HAVING bool_and(failure_reason_code IS NOT DISTINCT FROM 'None')
        ), [{means_sql}]
        FROM pass_readings GROUP BY {sql.PASS_KEY}
    """
    passes = [row for row in duckdb_rows(data_dir, vectors_sql) if None not in row[-1]]
    expected = []
    for step_id in {row[1] for row in passes}:
        step_passes = [row for row in passes if row[1] == step_id]
        baseline = np.array(
            [vector for *_, is_baseline, vector in step_passes if is_baseline]
        )
        has_valid_baseline = (
            len(baseline) >= 10 and np.linalg.det(np.corrcoef(baseline.T)) >= 1e-9
        )
        for *columns, vector in step_passes:
            score = None
            if has_valid_baseline:
                deviation = vector - baseline.mean(axis=0)
                score = float(
                    deviation @ np.linalg.solve(np.cov(baseline.T), deviation)
                )
            expected.append((*columns, score, score is not None and score > 16.27))
    assert_rows_equal(queries.multivariate_fault_scores(spark, data_dir), expected)


def test_similar_wafers_are_exact_nearest_neighbours(spark, data_dir):
    points = {
        wafer: means / SCALES
        for wafer, means in load_sensor_signatures(data_dir).items()
    }
    failed_wafers_sql = (
        "SELECT wafer_id FROM yield_results WHERE failure_reason_code = 'Etch_Anomaly'"
    )
    expected = []
    for wafer in {row[0] for row in duckdb_rows(data_dir, failed_wafers_sql)} & set(
        points
    ):
        distances = np.sort(
            np.linalg.norm(list(points.values()) - points[wafer], axis=1)
        )
        expected += [
            (wafer, rank, distance) for rank, distance in enumerate(distances[1:6], 1)
        ]
    assert_rows_equal(
        queries.similar_etch_wafers(spark, data_dir).drop("neighbour_id"), expected
    )


def test_clusters_are_converged_ordered_by_pressure_and_deterministic(
    spark, data_dir, sample_dir
):
    rows = collect_rows(queries.cluster_etch_signatures(spark, data_dir))
    expected = [
        (wafer, *means) for wafer, means in load_sensor_signatures(data_dir).items()
    ]
    assert_rows_equal([row[:-1] for row in rows], expected)

    points = np.array([row[1:4] for row in rows]) / SCALES
    labels = np.array([r[4] - 1 for r in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    if data_dir == sample_dir:
        assert squared_distances.min(axis=1).mean() <= 0.3 * points.var(axis=0).sum()
        assert_rows_equal(queries.cluster_etch_signatures(spark, data_dir), rows)


def test_yield_prediction_beats_mean_baseline_without_label_leakage(spark, sample_dir):
    readings_df, logs_df, results_df = tables(spark, sample_dir, *FEED_TABLES)
    predictions_df = prediction.predict_yield(readings_df, logs_df, results_df)
    wafers_pdf = predictions_df.toPandas()
    test_pdf = wafers_pdf[wafers_pdf.is_test]
    train_mean = wafers_pdf[~wafers_pdf.is_test].actual_yield.mean()
    error = np.linalg.norm(test_pdf.actual_yield - test_pdf.predicted_yield)
    assert error <= 0.75 * np.linalg.norm(test_pdf.actual_yield - train_mean)

    yield_col = F.col("final_yield_percentage")
    should_relabel = prediction.is_test_wafer() & yield_col.between(0, 100)
    relabelled_df = results_df.withColumn(
        "final_yield_percentage", F.when(should_relabel, 0.0).otherwise(yield_col)
    )
    rerun_df = prediction.predict_yield(readings_df, logs_df, relabelled_df)
    assert_rows_equal(
        rerun_df.drop("actual_yield"), collect_rows(predictions_df.drop("actual_yield"))
    )


def test_failure_classifier_is_accurate_without_label_leakage(spark, sample_dir):
    readings_df, logs_df, results_df = tables(spark, sample_dir, *FEED_TABLES)
    predictions_df = prediction.classify_failures(readings_df, logs_df, results_df)
    test_pdf = predictions_df.where("is_test").toPandas()
    is_correct = test_pdf.actual_reason == test_pdf.predicted_reason
    is_normal = test_pdf.actual_reason == "None"
    assert is_correct[is_normal].mean() >= 0.9
    assert is_correct[~is_normal].mean() >= 0.6

    reason_col = F.col("failure_reason_code")
    injected_reason = F.when(
        prediction.is_test_wafer() & (reason_col == "None"), "Planted_Anomaly"
    )
    relabelled_df = results_df.withColumn(
        "failure_reason_code", injected_reason.otherwise(reason_col)
    )
    rerun_df = prediction.classify_failures(
        readings_df.repartition(5), logs_df, relabelled_df
    )
    assert_rows_equal(
        rerun_df.drop("actual_reason"),
        collect_rows(predictions_df.drop("actual_reason")),
    )


def test_failure_classifier_handles_high_cardinality_labels(spark):
    wafers = [
        (f"W{step_id}-{slot}", step_id) for step_id in range(70) for slot in range(10)
    ]
    predictions_df = prediction.classify_failures(
        make_table_df(
            spark,
            "sensor_readings",
            *[make_reading(1, 80.0, wafer=wafer) for wafer, _ in wafers],
        ),
        make_table_df(
            spark,
            "wafer_logs",
            *[log(step(0, 9, step_id), wafer=wafer) for wafer, step_id in wafers],
        ),
        make_table_df(
            spark,
            "yield_results",
            *[result(5.0, f"{step_id}_Anomaly", wafer) for wafer, step_id in wafers],
        ),
    )
    assert predictions_df.where("predicted_reason = actual_reason").count() == len(
        wafers
    )


def test_handover_factor_count_is_bounded_without_dropping_handovers(spark):
    tool_pairs = [(f"A{i}", f"B{j}") for i in range(20) for j in range(20)]
    logs = [
        log(step(0, 5, 1, "Coat", a), step(6, 9, tool=b), wafer=a + b)
        for a, b in tool_pairs
    ]
    input_dfs = make_table_df(spark, "sensor_readings"), make_table_df(
        spark, "wafer_logs", *logs
    )
    handovers_pdf = (
        wafer_factors(*input_dfs, handover_slots=16)
        .where("kind = 'interaction'")
        .toPandas()
    )
    assert set(handovers_pdf.cause) == {f"{b} after {a}" for a, b in tool_pairs}
    assert handovers_pdf.factor.nunique() == 16


def roc_auc(scores, labels) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    return (
        np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()).mean()
        + 1
    ) / 2


def test_anomalous_steps_score_higher_without_label_leakage(spark, sample_dir):
    steps_df, samples_df = tables(spark, sample_dir, "pilot_steps", "pilot_samples")
    scores_df = prediction.score_steps(steps_df, samples_df)
    test_pdf = scores_df.where("role = 'test'").toPandas()
    assert roc_auc(test_pdf.score, test_pdf.is_anomaly) >= 0.9

    relabelled_df = steps_df.withColumn(
        "is_anomaly", F.expr("is_anomaly <> (slot_no % 5 = 0)")
    )
    rerun_df = prediction.score_steps(relabelled_df, samples_df.repartition(5))
    assert_rows_equal(
        rerun_df.drop("is_anomaly"), collect_rows(scores_df.drop("is_anomaly"))
    )


def test_risk_scores_predict_faults_without_lookahead_bias(spark, sample_dir):
    readings_df, logs_df = tables(spark, sample_dir, "sensor_readings", "wafer_logs")
    risks_df = tool_faults.predict_fault_risks(readings_df, logs_df)
    test_pdf = risks_df.where("is_test").toPandas()
    assert roc_auc(test_pdf.risk, test_pdf.is_faulty) >= 0.67
    assert test_pdf.start_time.dt.date.nunique() == 7

    cutoff = F.lit(str(test_pdf.start_time.median().floor("s"))).cast("timestamp_ntz")
    rerun_df = tool_faults.predict_fault_risks(
        readings_df.where(F.col("reading_time") < cutoff), logs_df
    )
    started_by_cutoff = F.col("start_time") <= cutoff
    expected = collect_rows(risks_df.where(started_by_cutoff).drop("is_faulty"))
    assert_rows_equal(rerun_df.where(started_by_cutoff).drop("is_faulty"), expected)


def test_fault_requires_pressure_and_power_anomalies_at_two_timestamps(spark):
    def make_spike(offset_sec: int, wafer: str, power: float = 900.0) -> list[tuple]:
        return [
            make_reading(offset_sec, 60.0, wafer=wafer),
            make_reading(offset_sec, power, "RF_Power_W", wafer),
        ]

    readings = [
        *make_spike(0, "twice"),
        *make_spike(9, "twice"),
        *make_spike(0, "repeat") * 2,
    ]
    readings += [
        *make_spike(0, "at the limit"),
        *make_spike(9, "at the limit", power=990.0),
    ]
    logs = [
        log(step(0, 9), wafer=wafer) for wafer in ("twice", "repeat", "at the limit")
    ]
    input_dfs = make_table_df(spark, "sensor_readings", *readings), make_table_df(
        spark, "wafer_logs", *logs
    )
    risks_df = tool_faults.predict_fault_risks(*input_dfs).select(
        "wafer_id", "is_test", "is_faulty", "risk"
    )
    assert_rows_equal(
        risks_df, [(row[0], True, row[0] == "twice", 0.5) for row in logs]
    )


def test_loss_attributions_sum_to_shortfall_and_identify_failed_steps(
    spark, sample_dir
):
    causes_pdf = queries.explain_yield_loss(spark, sample_dir).toPandas()
    causes_by_wafer = causes_pdf.groupby("wafer_id")
    assert np.allclose(
        causes_by_wafer.lost_points.sum(), causes_by_wafer.shortfall.first(), atol=1e-4
    )

    failed_steps_sql = f"""
        WITH {sql.WITH_PASSES}, {sql.WITH_BLAMED_PASSES}
        SELECT wafer_id, list(step_id) FROM blamed_passes WHERE is_blamed GROUP BY ALL
    """
    failed_steps = dict(duckdb_rows(sample_dir, failed_steps_sql))
    top_causes_pdf = causes_pdf[
        (causes_pdf.cause_rank == 1) & causes_pdf.wafer_id.isin(failed_steps)
    ]
    assert (
        np.mean(
            [
                row.step_id in failed_steps[row.wafer_id]
                for row in top_causes_pdf.itertuples()
            ]
        )
        >= 0.7
    )


def test_predictions_are_valid_for_edge_case_data(spark, odd_dir):
    yields_pdf = queries.predict_wafer_yield(spark, odd_dir).toPandas()
    actual_yields = duckdb_rows(
        odd_dir, f"WITH {sql.WITH_WAFER_YIELDS} FROM wafer_yields"
    )
    assert len(yields_pdf) == len(actual_yields)
    assert yields_pdf.predicted_yield.between(0, 100).all()

    reasons_pdf = queries.classify_failure_reason(spark, odd_dir).toPandas()
    assert reasons_pdf.predicted_reason.isin(
        reasons_pdf.actual_reason[~reasons_pdf.is_test]
    ).all()

    scores_pdf = queries.detect_step_anomalies(spark, odd_dir).toPandas()
    assert len(scores_pdf) == len(duckdb_rows(odd_dir, "FROM pilot_steps"))
    assert scores_pdf.score.between(0, 1).all()


@pytest.mark.parametrize(
    ("training", "expected"), [([], (None, None)), (["W1"], (80.0, "Etch_Anomaly"))]
)
def test_predictions_with_empty_or_single_row_training_set(spark, training, expected):
    results = [
        result(50.0, wafer="W3"),
        *[result(80.0, "Etch_Anomaly", wafer) for wafer in training],
    ]
    input_dfs = [
        make_table_df(spark, name, *rows)
        for name, rows in zip(FEED_TABLES, [[], [], results])
    ]
    models = prediction.predict_yield, prediction.classify_failures
    assert (
        tuple(model(*input_dfs).where("is_test").first()[-1] for model in models)
        == expected
    )


def test_injected_loss_causes_are_ranked_first(spark):
    rng, readings, logs, results, expected_causes = Random(0), [], [], [], {}
    for i in range(900):
        wafer, coater, etcher = f"W{i}", rng.choice("ABCDE"), rng.choice("VWXYZ")
        spikes = [70.0, 80.0] if rng.random() < 0.1 else []
        causes = ["Pressure_Torr excursions"] * bool(spikes) + ["ran on A"] * (
            coater == "A"
        )
        causes += ["Y after B"] * ((coater, etcher) == ("B", "Y"))
        readings += [
            make_reading(70, value, wafer=wafer, tool=etcher)
            for value in [50.0, *spikes]
        ]
        logs.append(
            log(step(0, 50, 1, "Coat", coater), step(60, 90, tool=etcher), wafer=wafer)
        )
        results.append(result(95.0 - 12 * len(causes), wafer=wafer))
        expected_causes[wafer] = causes
    results.append(result(40.0, wafer="unlogged"))
    expected_causes["unlogged"] = ["no recorded cause"]

    table_names = *FEED_TABLES, "dim_equipment"
    input_dfs = [
        make_table_df(spark, name, *rows)
        for name, rows in zip(table_names, [readings, logs, results, []])
    ]
    top_causes = (
        attribution.explain_losses(*input_dfs).where("cause_rank = 1").collect()
    )
    assert {row.wafer_id for row in top_causes} == {
        wafer for wafer in expected_causes if expected_causes[wafer]
    }
    assert all(row.cause in expected_causes[row.wafer_id] for row in top_causes)
