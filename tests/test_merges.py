"""Tests that merged tables are unaffected by batch order, replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from tests.building import at, day, make_table_df, log, result, step
from tests.comparison import assert_matches_sql, assert_rows_equal
from waferline.plans import duckdb_sql
from waferline.plans.current_yield import CurrentYield
from waferline.plans.equipment_history import EquipmentHistory
from waferline.schemas import INT, TEXT, struct
from waferline.sources.tables import create_small_df, table, tables

KEY_VALUE_SCHEMA = struct(key=TEXT, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, KEY_VALUE_SCHEMA)


def out_of_order_days():
    """Return batch filters for the later dates, the earlier dates, then a replay of the later dates."""
    is_later = F.col("dt") > day(0)
    return [is_later, ~is_later, is_later]


def test_current_yield_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    for batch_filter in out_of_order_days():
        current_yield = CurrentYield(spark, str(tmp_path))
        current_yield.merge(table(spark, odd_dir, "yield_results").filter(batch_filter))
    assert_matches_sql(current_yield.result(), odd_dir, duckdb_sql.MERGE_WAFER_YIELD)


def test_late_updates_can_split_and_merge_scd2_versions(spark, tmp_path):
    history = EquipmentHistory(spark, str(tmp_path))
    equipment_df = make_table_df(spark, "dim_equipment", ("T1", "Etcher", "A", None))

    def merge_and_get_versions(update_id: int, offset_sec: int, model: str):
        update = update_id, at(offset_sec), model, "Etcher", "T1"
        history.merge(equipment_df, make_table_df(spark, "equipment_updates", update))
        return history.result().select("version_no", "model_name", "valid_to")

    assert_rows_equal(merge_and_get_versions(1, 20, "A"), [(1, "A", None)])
    assert_rows_equal(
        merge_and_get_versions(2, 10, "B"),
        [(1, "A", at(10)), (2, "B", at(20)), (3, "A", None)],
    )
    assert_rows_equal(merge_and_get_versions(3, 10, "A"), [(1, "A", None)])
