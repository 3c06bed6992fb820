"""Sort keys for selecting the top row per group with `min_by`, which aggregates map-side."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.functions.numbers import ColumnOrName, to_column


def nulls_last(value: ColumnOrName) -> Column:
    """Return a sort key that orders values ascending, with nulls last."""
    return F.struct(
        to_column(value).isNull().alias("is_null"), to_column(value).alias("value")
    )


def latest_first(timestamp: ColumnOrName) -> Column:
    """Return a sort key that orders dates or timestamps from newest to oldest."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") - to_column(timestamp).cast(
        "timestamp_ntz"
    )


def first_row_by(columns: list[str], *order_by: ColumnOrName) -> Column:
    """Aggregate to a struct of `columns` from the row that sorts first by `order_by`."""
    return F.min_by(F.struct(*columns), F.struct(*order_by))
