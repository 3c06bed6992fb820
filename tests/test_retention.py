"""Tests that retention never loses or double-counts readings and deletes only files it created."""

from pathlib import Path

import pytest

from tests.building import NAN, at, day, make_table_df, make_reading, write_tables
from tests.comparison import assert_rows_equal
from waferline.cli import main
from waferline.fab import PRESSURE
from waferline.plans.retention import SensorHistory
from waferline.sources.files import DirectoryManager


@pytest.fixture
def readings(spark):
    return lambda *rows: make_table_df(spark, "sensor_readings", *rows)


def days_on_disk(root: Path) -> list[str]:
    return sorted(
        partition_dir.name.removeprefix("dt=")
        for partition_dir in root.glob("raw/*/dt=*")
    )


def counts(history: SensorHistory):
    return history.result().select("tier", "row_count")


def test_late_reading_is_included_in_hourly_summary(spark, readings, tmp_path):
    history = SensorHistory(spark, str(tmp_path), kept_days=2)
    retained_rows = [
        make_reading(9, 7.0, on=2),
        make_reading(9, 7.0, on=2),
        make_reading(3600, None, on=3),
    ]
    on_time_rows = [
        make_reading(0, 1.0),
        make_reading(1, 3.0),
        make_reading(2, NAN),
        make_reading(None, 4.0, tool=None),
    ]
    late_rows = [
        make_reading(3599, 5.0, on=1),
        make_reading(None, 4.0, tool=None, on=1),
    ]
    for batch in ([*on_time_rows, *late_rows, *retained_rows[:2]], retained_rows[2:]):
        history.store(readings(*batch))
        assert history.expire() == []
    expected = [
        ("summary", "T1", PRESSURE, at(0), 4, 3, 3.0, 1.0, 5.0, 2.0),
        ("summary", None, PRESSURE, None, 2, 2, 4.0, 4.0, 4.0, 0.0),
        ("raw", "T1", PRESSURE, at(0), 2, 2, 7.0, 7.0, 7.0, 0.0),
        ("raw", "T1", PRESSURE, at(3600), 1, 0, None, None, None, None),
    ]
    assert_rows_equal(history.result(), expected)
    assert_rows_equal(history.readings(), retained_rows)
    assert days_on_disk(tmp_path) == [str(day(2)), str(day(3))]


def test_expired_partitions_from_previous_run_are_summarised_once_and_reported(
    spark, tmp_path, capsys
):
    input_dir = write_tables(
        tmp_path, sensor_readings=[make_reading(0, 1.0), make_reading(0, 2.0, on=7)]
    )
    root = tmp_path / "store"
    for offset in (0, 7, 7):
        main(
            [
                "expire-history",
                f"--dates={day(offset)}",
                f"--data-dir={input_dir}",
                f"--root={root}",
            ]
        )
    reported_partitions = [
        line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert reported_partitions == [f"dt={day(0)}"] * 2
    assert days_on_disk(root) == [str(day(0)), str(day(7))]
    assert_rows_equal(
        counts(SensorHistory(spark, str(root))), [("summary", 1), ("raw", 1)]
    )


def test_partially_written_batch_is_ignored_and_can_be_retried(
    spark, readings, tmp_path
):
    partial_df = readings(make_reading(0, 1.0)).drop("dt")
    partial_df.write.parquet(f"{tmp_path}/raw/batch-unfinished/dt={day(0)}")
    history = SensorHistory(spark, str(tmp_path))
    assert history.expire() == [] and history.result().isEmpty()
    history.store(readings(make_reading(0, 1.0), make_reading(1, 2.0)))
    assert_rows_equal(counts(history), [("raw", 2)])


def test_directory_manager_deletes_only_directories_it_created(spark, tmp_path):
    manager = DirectoryManager(spark)
    owned_dir = manager.make(str(tmp_path), "batch")
    other_dir = DirectoryManager(spark).make(str(tmp_path), "batch")
    assert not any(map(manager.discard, (other_dir, str(tmp_path), f"{owned_dir}/..")))
    assert manager.discard(owned_dir)
    assert [path.name for path in tmp_path.iterdir()] == [other_dir.rpartition("/")[2]]
