"""Tests for the files that jobs write to their output directory."""

import pytest
from tests.comparison import assert_rows_equal, collect_rows
from waferline import cli
from waferline.sources.tables import table

QUERIES = cli.named_queries()


@pytest.mark.parametrize("name", ["compact_sensor_readings"])
def test_job_is_idempotent_and_preserves_unrelated_files(
    spark, odd_dir, tmp_path, name
):
    (tmp_path / "notes.txt").write_text("kept")
    first_run_rows = collect_rows(QUERIES[name](spark, odd_dir, str(tmp_path)))
    assert_rows_equal(QUERIES[name](spark, odd_dir, str(tmp_path)), first_run_rows)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_accepted_and_quarantined_readings_reconcile_with_input(
    spark, odd_dir, tmp_path
):
    command = ["query", "validate_sensor_readings", "--data-dir", odd_dir]
    assert cli.main([*command, "--output", str(tmp_path)]) == 0
    output_df = spark.read.parquet(str(tmp_path / "validated"))
    readings_df = table(spark, odd_dir, "sensor_readings")
    assert_rows_equal(output_df.select(*readings_df.columns), collect_rows(readings_df))
