"""Helpers for formatting batch and wafer IDs and quoting column and table names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.functions.numbers import ColumnOrName, to_column

# Batch 0 is "B-1000", and the wafer in its slot 0 is "W-B-1000-100".
FIRST_BATCH = 1000
FIRST_SLOT = 100


def quoted(name: str) -> str:
    """Backtick-quote a column or table name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def batch_id(batch_no: ColumnOrName = "batch_no") -> Column:
    return F.concat(F.lit("B-"), _format_with_offset(batch_no, FIRST_BATCH))


def wafer_id(
    batch_no: ColumnOrName = "batch_no", slot_no: ColumnOrName = "slot_no"
) -> Column:
    return F.concat(
        F.lit("W-"),
        batch_id(batch_no),
        F.lit("-"),
        _format_with_offset(slot_no, FIRST_SLOT),
    )


def _format_with_offset(number: ColumnOrName, offset: int) -> Column:
    return (to_column(number).cast("bigint") + offset).cast("string")
