"""A star schema warehouse backed by Spark catalog tables."""

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waferline.functions.naming import quoted
from waferline.operators.days import distinct_days
from waferline.operators.joins import align_columns, union_by_name
from waferline.schemas import struct
from waferline.sources import files
from waferline.sources.facts import overwrite_days

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


class Warehouse:
    """A catalog database whose loads overwrite rather than append, making them idempotent.

    A table is created on its first load. Later loads are aligned to its schema by column name.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = unquote(files.qualify_uri(spark, location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION ?",
            [self.location],
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the warehouse at `location`, deriving the database name from that path."""
        return cls(
            spark, f"fab_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}", location
        )

    def table(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, or only the given days of a fact table."""
        self._find(name)
        df = self.spark.table(self._full_name(name))
        return df if days is None else df.filter(F.col("dt").isin(*days))

    def create(self, name: str, schema: StructType, *partition_cols: str) -> None:
        """Create the table if it does not exist."""
        if not self._find(name):
            files.create_dir(self.spark, f"{self.location}/{name}")
            self._register(name, schema, partition_cols)

    def widen(self, name: str, schema: StructType) -> None:
        """Add any columns of `schema` missing from the table. They are null in existing rows."""
        existing_cols = {column.lower() for column in self.table(name).columns}
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_cols
        ]:
            columns_ddl = struct(*new_fields).toDDL()
            self.spark.sql(
                f"ALTER TABLE {self._full_name(name)} ADD COLUMNS ({columns_ddl})"
            )

    def replace(self, name: str, df: DataFrame, *partition_cols: str) -> None:
        """Overwrite the whole table or, if partitioned, only the partitions present in `df`."""
        self.create(name, df.schema, *partition_cols)
        if partition_cols:
            self._require_partition_overwrite(name, ", ".join(partition_cols))
        aligned_df = align_columns(df, self.table(name).schema)
        aligned_df.write.insertInto(self._full_name(name), overwrite=True)

    def replace_days(self, name: str, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite only the given days of a fact table, clearing any with no rows in `df`."""
        for day in overwrite_days(
            df, days, lambda days_df: self.replace(name, days_df, "dt")
        ):
            self._clear(name, {"dt": day})

    def replace_shares(
        self, name: str, df: DataFrame, owner_partitions: DataFrame, owner_col: str
    ) -> None:
        """Replace the rows of the given (owner, day) pairs with `df`, keeping other owners' rows.

        `owner_partitions` contains `owner_col` and the partition columns, `dt` first. The new
        contents of all affected partitions are staged before any is overwritten. If a load is
        interrupted, the next one replays the staged data, so other owners lose no rows.
        """
        join_keys = [owner_col, "dt"]
        partition_cols = owner_partitions.drop(owner_col).columns
        self.create(name, df.schema, *partition_cols)
        pending_dir = f"{self.location}/_pending/{name}"
        for marker in files.glob_paths(self.spark, f"{pending_dir}/*/rows/_SUCCESS"):
            self._apply(name, marker.removesuffix("/rows/_SUCCESS"), partition_cols)

        existing_df = self.table(name, distinct_days(owner_partitions))
        stale_partitions = (
            existing_df.join(owner_partitions, join_keys, "left_semi")
            .select(*partition_cols)
            .distinct()
        )
        affected_partitions = union_by_name(
            stale_partitions, owner_partitions.select(*partition_cols)
        ).distinct()
        retained_df = existing_df.join(
            affected_partitions, partition_cols, "left_semi"
        ).join(owner_partitions, join_keys, "left_anti")
        dir_manager = files.DirectoryManager(self.spark)
        staging_dir = dir_manager.make(pending_dir, "load")
        writer = align_columns(union_by_name(retained_df, df), existing_df.schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{staging_dir}/rows")

        for partition in stale_partitions.subtract(
            self._saved(name, staging_dir).select(*partition_cols)
        ).collect():
            self._clear(name, partition.asDict())
        self._apply(name, staging_dir, partition_cols)
        # Delete the staged rows first, so leftover data never exists without its `applied` marker.
        dir_manager.discard(f"{staging_dir}/rows")
        dir_manager.discard(staging_dir)

    def _saved(self, name: str, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.table(name).schema).parquet(
            f"{staging_dir}/rows"
        )

    def _apply(
        self, name: str, staging_dir: str, partition_cols: Sequence[str]
    ) -> None:
        """Overwrite partitions with a load's staged rows, unless it is marked as applied."""
        if not files.exists(self.spark, f"{staging_dir}/applied"):
            self.replace(
                name,
                self._saved(name, staging_dir).hint("rebalance", *partition_cols),
                *partition_cols,
            )
            files.create_dir(self.spark, f"{staging_dir}/applied")

    def _clear(self, name: str, partition_spec: Mapping[str, object]) -> None:
        """Truncate a partition if it exists. Dynamic overwrite skips those with no new rows."""
        spec_sql = ", ".join(f"{column} = ?" for column in partition_spec)
        partition = f"{self._full_name(name)} PARTITION ({spec_sql})"
        values = [str(value) for value in partition_spec.values()]
        if self.spark.sql(f"SHOW PARTITIONS {partition}", values).collect():
            nulls = ", ".join(
                ["NULL"] * (len(self.table(name).columns) - len(partition_spec))
            )
            self.spark.sql(
                f"INSERT OVERWRITE {partition} SELECT {nulls} WHERE false", values
            )

    def _require_partition_overwrite(self, name: str, partition_cols_sql: str) -> None:
        """Raise unless the table has the expected partitioning and uses dynamic overwrite.

        Otherwise, an overwrite could truncate an entire table that was created elsewhere.
        """
        ddl = (
            self.spark.sql(f"SHOW CREATE TABLE {self._full_name(name)}")
            .first()[0]
            .lower()
        )
        mode_match = re.search(r"'partitionoverwritemode' = '(\w+)'", ddl)
        mode = (
            mode_match[1]
            if mode_match
            else self.spark.conf.get(_OVERWRITE_MODE_KEY).lower()
        )
        if mode != "dynamic" or f"partitioned by ({partition_cols_sql})" not in ddl:
            raise ValueError(
                f"{name} must be partitioned by {partition_cols_sql}, with {_OVERWRITE_MODE_KEY} set to dynamic"
            )

    def _find(self, name: str) -> bool:
        """Return whether the table exists, re-registering it if its catalog entry was lost."""
        if self.spark.catalog.tableExists(self._full_name(name)):
            return True
        table_dir = leaf_dir = f"{self.location}/{name}"
        partition_cols = []
        while partition_dirs := files.glob_paths(self.spark, f"{leaf_dir}/*=*"):
            leaf_dir = partition_dirs[0]
            partition_cols.append(leaf_dir.rpartition("/")[2].partition("=")[0])
        if not partition_cols and not files.find_first_data_file(self.spark, table_dir):
            return False
        self._register(
            name,
            self.spark.read.parquet(table_dir, mergeSchema=True).schema,
            partition_cols,
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(self._full_name(name))
        return True

    def _register(
        self, name: str, schema: StructType, partition_cols: Sequence[str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._full_name(name)} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION ?",
            [f"{self.location}/{name}"],
        )

    def _full_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"
