"""Reconstruct the change history lost when each dimension file overwrites the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions.clock import SECONDS_PER_HOUR, time_bin
from waferline.operators.joins import drop_null_rows, union_by_name
from waferline.operators.running import with_running_columns
from waferline.schemas import DIMENSIONS
from waferline.scratch import materialize
from waferline.sources.delivered_csv import parse_records_by_position, skip_bad_files

SNAPSHOT_COLUMNS = ["delivery_id", "site_id", "file_name", "delivered_at"]


def build_change_log(deliveries: DataFrame) -> DataFrame:
    """Return one row per tool or route step field that a site's file adds, changes or removes.

    Each file with no malformed records is a full snapshot, diffed against the site's previous one.
    Records without an id are ignored; for duplicate ids within a file, the last record is used.
    """
    return union_by_name(*[_diff_snapshots(deliveries, name) for name in DIMENSIONS])


def _diff_snapshots(deliveries: DataFrame, dimension: str) -> DataFrame:
    dimension_files = deliveries.filter(F.col("file_name") == f"{dimension}.csv").drop(
        "dt"
    )
    parsed = parse_records_by_position(dimension_files, DIMENSIONS[dimension])
    records = skip_bad_files(
        materialize(parsed.withColumnRenamed("line_no", "place").drop("line"))
    )
    window_args = (
        ["site_id"],
        ["delivered_at", "delivery_id"],
        time_bin("delivered_at", SECONDS_PER_HOUR),
    )
    valid_deliveries = records.select(*SNAPSHOT_COLUMNS).distinct()
    snapshots = materialize(
        with_running_columns(
            valid_deliveries, *window_args, totals={"version": F.lit(1)}
        )
    )

    key, *fields = DIMENSIONS[dimension].names
    values = F.array(*[F.col(name).cast("string") for name in fields])

    def get_snapshot_values(lag: int) -> Column:
        return F.max_by(values, F.when(F.col("age") == lag, F.col("place")))

    # Emit each record twice: as the new state of its own version and the old state of the next.
    changes = (
        drop_null_rows(records, key)
        .join(snapshots.select("delivery_id", "version"), "delivery_id")
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy("site_id", (F.col("version") + F.col("age")).alias("version"), key)
        .agg(get_snapshot_values(1).alias("old"), get_snapshot_values(0).alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .join(snapshots, ["site_id", "version"])
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    field_changes = changes.select(
        "*", F.posexplode(F.lit(fields)).alias("at", "field_name")
    ).select(
        *SNAPSHOT_COLUMNS,
        F.col(key).cast("string").alias("member_id"),
        "field_name",
        change_kind.alias("change_kind"),
        old[F.col("at")].alias("old_value"),
        new[F.col("at")].alias("new_value"),
    )
    return field_changes.filter(
        "change_kind <> 'changed' OR old_value IS DISTINCT FROM new_value"
    )
