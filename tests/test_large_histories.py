"""Tests that jobs over the full sensor history minimise shuffles and keep task sizes bounded."""

from tests.building import NAN, day, make_table_df, log, make_reading, step
from tests.comparison import assert_rows_equal
from tests.watching import parse_shuffles, watched_writes
from waferline.operators import joins
from waferline.plans.archive import compact_readings
from waferline.plans.late_readings import IncrementalStepStatistics
from waferline.quality.validation import quarantine_invalid_readings
from waferline.streaming.ingest import SensorIngest
from waferline.streaming.steps import StepMeasurements


def test_late_readings_are_deduplicated_without_extra_shuffle(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    statistics = IncrementalStepStatistics(spark, str(tmp_path))
    readings_df = make_table_df(
        spark, "sensor_readings", *[make_reading(1, 49.0), make_reading(700, 51.0)] * 2
    )
    with watched_writes() as writes:
        statistics.merge(
            readings_df, make_table_df(spark, "wafer_logs", log(step(0, 900)))
        )
    (shuffle_keys,) = [
        parse_shuffles(write.plan) for write in writes if "/daily/" in write.path
    ]
    assert sum("slot" in key for key in shuffle_keys) == 2
    assert not any("reading_time" in key for key in shuffle_keys)
    assert_rows_equal(
        statistics.result().select("reading_count", "avg_value"), [(2, 50.0)]
    )


def test_quarantine_partitions_readings_without_sorting(spark, tmp_path):
    readings_df = make_table_df(
        spark,
        "sensor_readings",
        make_reading(1, 1.0),
        make_reading(2, NAN),
        make_reading(3, 3.0),
    )
    equipment_df = make_table_df(spark, "dim_equipment", ("T1", "Etcher", None, None))
    with watched_writes() as writes:
        quarantine_invalid_readings(
            readings_df.coalesce(1), equipment_df, str(tmp_path)
        )
    assert [write.sorts_by_partition for write in writes] == [False]
    stored_df = spark.read.parquet(str(tmp_path)).select("verdict", "sensor_value")
    assert_rows_equal(
        stored_df, [("accepted", 1.0), ("quarantined", NAN), ("accepted", 3.0)]
    )


def test_step_statistics_upsert_shuffles_once(spark, settings, tmp_path, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1)
    job = StepMeasurements(spark, str(tmp_path))
    logs_df = make_table_df(
        spark, "wafer_logs", *[log(step(0, 9), wafer=wafer) for wafer in "ABC"]
    )
    with watched_writes() as writes:
        for batch_id, wafers in enumerate(["ABC", "A", "AB"]):
            rows = [
                make_reading(batch_id, 10.0 * batch_id, wafer=wafer) for wafer in wafers
            ]
            job.store(
                job.prepare(make_table_df(spark, "sensor_readings", *rows), logs_df),
                batch_id,
            )
    upserts = [write for write in writes if "/statistics/" in write.path]
    assert [len(parse_shuffles(write.plan)) for write in upserts] == [1, 1, 1]
    assert [spark.read.parquet(write.path).count() for write in upserts] == [3, 1, 2]
    stored_df = job.result().select("wafer_id", "reading_count", "avg_value")
    assert_rows_equal(stored_df, [("A", 3, 10.0), ("B", 2, 10.0), ("C", 1, 0.0)])


def test_ingest_shuffles_once_per_batch(spark, tmp_path):
    job = SensorIngest(spark, str(tmp_path))
    with watched_writes() as writes:
        for batch_id in range(2):
            rows = [make_reading(0, NAN), make_reading(90_000, float(batch_id))] * 2
            job.store(
                job.prepare(make_table_df(spark, "sensor_readings", *rows)), batch_id
            )
    assert [
        len(parse_shuffles(write.plan))
        for write in writes
        if "/readings/" in write.path
    ] == [1, 1]
    stored_df = job.result().select("reading_date", "sensor_value")
    assert_rows_equal(stored_df, [(day(0), NAN), (day(1), 0.0), (day(1), 1.0)])
