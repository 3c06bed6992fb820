"""Merge equipment updates into a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators.equipment import HISTORY_SCHEMA, build_equipment_versions
from waferline.operators.joins import join_aggregates, union_by_name
from waferline.schemas import EQUIPMENT_UPDATES
from waferline.sources.batched import AppendTable, UpsertTable


class EquipmentHistory:
    """SCD Type 2 equipment table that accepts batches of updates in any order.

    All updates are retained, because a late-arriving update can turn a previous no-op into a real
    change. Each merge recomputes the versions of the tools affected by the batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.updates = AppendTable(spark, f"{root}/updates", EQUIPMENT_UPDATES)
        self.table = UpsertTable(
            spark, f"{root}/history", HISTORY_SCHEMA, ["equipment_id", "version_no"]
        )

    def merge(self, equipment: DataFrame, updates: DataFrame) -> None:
        updated_ids = self.updates.append(updates).select("equipment_id")
        new_equipment = equipment.join(self.table.read(), "equipment_id", "left_anti")
        affected_ids = union_by_name(
            updated_ids, new_equipment.select("equipment_id")
        ).distinct()
        versions = build_equipment_versions(
            join_aggregates(equipment, affected_ids, ["equipment_id"], "left_semi"),
            join_aggregates(
                self.updates.read(), affected_ids, ["equipment_id"], "left_semi"
            ),
        )
        self.table.upsert(versions, replacing=self.table.read(matching=updated_ids))

    def result(self) -> DataFrame:
        return self.table.read()
