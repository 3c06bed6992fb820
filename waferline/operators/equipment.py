"""The SCD Type 2 equipment dimension: one row per tool and validity period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.joins import union_by_name
from waferline.schemas import BOOLEAN, DATE, INT, TEXT, TIME, struct

HISTORY_SCHEMA = struct(
    equipment_id=TEXT,
    version_no=INT,
    tool_type=TEXT,
    model_name=TEXT,
    install_date=DATE,
    valid_from=TIME,
    valid_to=TIME,
    is_current=BOOLEAN,
)


def build_equipment_versions(equipment: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each tool's version history, starting from its dimension row with a null `valid_from`.

    For updates with the same timestamp, the highest `update_id` is kept. No-op updates are ignored.
    """
    attributes = F.struct("tool_type", "model_name")
    changes = updates.groupBy(
        "equipment_id", F.col("changed_at").alias("valid_from")
    ).agg(F.max_by(attributes, "update_id").alias("description"))
    version_window = Window.partitionBy("equipment_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        union_by_name(
            equipment.select("equipment_id", attributes.alias("description")), changes
        )
        .withColumn("before", F.lag("description").over(version_window))
        .filter(~F.col("description").eqNullSafe(F.col("before")))
        .select(
            "equipment_id",
            F.row_number().over(version_window).alias("version_no"),
            "description.*",
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .join(equipment.select("equipment_id", "install_date"), "equipment_id", "left")
        .select(*HISTORY_SCHEMA.names)
    )
