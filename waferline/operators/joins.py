"""Joins and unions between DataFrames with different grains or schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waferline.functions.naming import quoted
from waferline.functions.numbers import all_of

BROADCAST_KEYS = 1_000_000


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-key aggregates back to `df` using null-safe key equality.

    A plain equi-join would reuse the aggregate's partitioning, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. The null-safe comparison forces an exchange on
    both sides, which AQE can split. Spark still broadcasts `agg_df` when it is small enough.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` without a shuffle before an exact join with the distinct keys in `keys_df`.

    Matching rows are always kept. Only key hashes are broadcast, so false positives are possible.
    No filter is applied if there are more than `BROADCAST_KEYS` keys.
    """
    if keys_df.count() > BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*keys_df.columns)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("_digest")))
    return df.join(hashes_df, key_hash == F.col("_digest"), "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, supports predicate pushdown."""
    return df.filter(all_of(*[F.col(name).isNotNull() for name in columns]))


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`, matching column names case-insensitively.

    Extra columns are dropped and missing columns are filled with null.
    """
    cols_by_name = {name.lower(): F.col(quoted(name)) for name in df.columns}
    return df.select(
        *[
            cols_by_name.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )
