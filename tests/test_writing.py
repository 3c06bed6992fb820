"""Tests for partitioned writes that skip the sort on partition columns."""

from contextlib import ExitStack
from waferline.schemas import DATE, INT, struct
from waferline.sources.warehouse import Warehouse
from waferline.sources.writing import unsorted_writes


def test_sort_is_disabled_until_last_overlapping_context_exits(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path))
    warehouse.create("days", struct(value=INT, dt=DATE), "dt")
    source_sql = "SELECT 1, date_from_unix_date(id) FROM range(9)"

    def plan_has_sort() -> bool:
        plan = spark.sql(
            f"EXPLAIN INSERT INTO {warehouse.database}.days {source_sql}"
        ).first()[0]
        return "Sort [" in plan

    with ExitStack() as stack:
        with unsorted_writes(spark):
            stack.enter_context(unsorted_writes(spark))
        assert not plan_has_sort()
    assert plan_has_sort()
