"""Streaming tests: each job restarts per set of input files and is stopped once in the last set."""

import pytest

from tests.building import (
    at,
    day,
    make_delivery,
    make_table_df,
    log,
    make_reading,
    result,
    step,
    write_table,
)
from tests.comparison import assert_rows_equal
from waferline.plans.landing import land
from waferline.sources.layout import FEEDS
from waferline.streaming.ingest import LakeIngest


def test_lake_ingest_reads_landed_csv_files_incrementally(spark, tmp_path):
    csv_text = "header\n2025-03-09T02:00:00,T1,W1,Pressure_Torr,50\n2025-03-09T02:00:01,T1,W1,Bad,ERR"
    job = LakeIngest(spark, str(tmp_path / "job"))
    lake_root = str(tmp_path / "lake")
    for day_offset in (0, 1):
        delivery = make_delivery(
            day_offset, FEEDS[0].file_name(day(day_offset)), csv_text, on=day_offset
        )
        land(make_table_df(spark, "feed_files", delivery), lake_root)
        job.start(lake_root).awaitTermination()
    assert_rows_equal(job.result(), [make_reading(0, 50.0)])
    assert_rows_equal(
        job.quarantine.read(),
        [make_reading(None, None, "Bad", on=day_offset) for day_offset in (0, 1)],
    )
