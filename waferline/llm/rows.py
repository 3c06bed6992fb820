"""Helpers for reading corpus tables and passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions.naming import quoted


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_id(name: str) -> Column:
    return F.col(name).cast("bigint").alias(name)


def as_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def wrap_rows(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `working_columns`."""
    return df.select(F.struct(*_columns(df)).alias("row"), *working_columns)


def unwrap_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and append `result_columns`, replacing any with the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_columns], *result_columns
    )


def row_digest(df: DataFrame) -> Column:
    """Hash all columns to distinguish different rows that share an id."""
    columns = _columns(df)
    return F.xxhash64(
        *[c.isNull() for c in columns], *[c.cast("string") for c in columns]
    )


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `is_good` per doc_id, dropping labels other than 0 or 1 and conflicting labels."""
    typed_labels = labels.select(
        as_id("doc_id"), F.col("quality").cast("double").alias("quality")
    )
    return (
        typed_labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select("doc_id", (F.col("lowest") == 1).alias("is_good"))
    )


def _columns(df: DataFrame) -> list[Column]:
    return [F.col(quoted(name)) for name in df.columns]
