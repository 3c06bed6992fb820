"""Parsing and validation of CSV files whose full contents are stored in a `file_text` column.

Spark's CSV reader validates only the fields that a query uses and cannot handle headers that differ
between files, so these files are parsed with column expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waferline.functions.numbers import all_of, false_if_null
from waferline.functions.text import (
    parse,
    split_csv_keep_quotes,
    split_csv,
    split_lines,
    unquote,
)
from waferline.operators.joins import join_aggregates
from waferline.schemas import TEXT

_DIAGNOSTIC_COLUMNS = ("line_no", "line", "is_bad")


def parse_records_by_position(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse files into one row per record, mapping fields to `schema` by position.

    The result has the files' other columns, `line_no`, `line`, the typed fields and `is_bad`.
    A record is bad if it has the wrong number of fields or one that cannot be parsed as its type.
    """
    return parse_typed_records(
        _explode_data_lines(add_positions_from_schema(files, schema)), schema
    )


def parse_records_by_header(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse files like `parse_records_by_position`, but map fields using each file's header.

    Name matching is case-insensitive. Unknown columns are dropped and missing ones are null. If a
    header has none of the expected names, every record in that file is bad.
    """
    first_line = F.regexp_replace(F.substring_index("file_text", "\n", 1), r"\r\z", "")
    return parse_typed_records(
        _explode_data_lines(add_positions_from_header(files, first_line, schema)),
        schema,
    )


def add_positions_from_schema(files: DataFrame, schema: StructType) -> DataFrame:
    """Add `_positions` and `_width` for files whose fields are in `schema` order."""
    positions = F.lit(list(range(len(schema))))
    return files.withColumns({"_positions": positions, "_width": F.lit(len(schema))})


def add_positions_from_header(
    files: DataFrame, header_line: Column, schema: StructType
) -> DataFrame:
    """Add `_positions` (each schema field's header index) and `_width` (expected field count)."""
    header = F.col("_header")
    positions = [
        F.nullif(F.array_position(header, name.lower()), F.lit(0))
        for name in schema.names
    ]
    return files.withColumn("_header", split_csv(F.lower(header_line))).select(
        *files.columns,
        F.array(*[(position - 1).cast("int") for position in positions]).alias(
            "_positions"
        ),
        F.when(F.coalesce(*positions).isNotNull(), F.array_size(header)).alias(
            "_width"
        ),
    )


def parse_typed_records(
    lines: DataFrame, schema: StructType, allow_non_finite: bool = False
) -> DataFrame:
    """Parse each `line` into typed fields and `is_bad`, dropping `_positions` and `_width`."""
    # Use a generator so each line is split only once. Spark would inline a plain expression
    # into every filter that it pushes down.
    split_df = lines.withColumn(
        "_fields", F.explode(F.array(split_csv_keep_quotes(F.col("line"))))
    )

    text_exprs = {}
    typed_exprs = {}
    checks = [F.array_size("_fields") == F.col("_width")]
    for index, field in enumerate(schema):
        text_col = f"_text_{index}"
        text_exprs[text_col] = F.nullif(
            unquote(F.get("_fields", F.col("_positions")[index])), F.lit("")
        )
        typed_exprs[field.name] = parse(text_col, field.dataType, allow_non_finite)
        if field.dataType != TEXT:
            checks.append(F.col(text_col).isNull() | F.col(field.name).isNotNull())
    is_bad = ~false_if_null(all_of(*checks))
    passthrough_cols = lines.drop("_positions", "_width").columns
    # The checks reference the typed columns by name, so each field is parsed only once.
    typed_df = split_df.withColumns(text_exprs).withColumns(typed_exprs)
    return typed_df.select(*passthrough_cols, *typed_exprs, is_bad.alias("is_bad"))


def _explode_data_lines(files: DataFrame) -> DataFrame:
    file_cols = files.drop("file_text").columns
    lines = files.select(
        *file_cols, F.posexplode(split_lines("file_text")).alias("_at", "line")
    )
    data_lines = lines.filter((F.col("_at") > 0) & (F.col("line") != ""))
    return data_lines.select(*file_cols, (F.col("_at") + 1).alias("line_no"), "line")


def count_records(records: DataFrame, *file_key: str) -> DataFrame:
    """Return `record_count` and `bad_count` for each file that has records."""
    return records.groupBy(*file_key).agg(
        F.count("*").alias("record_count"), F.count_if("is_bad").alias("bad_count")
    )


def skip_bad_records(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("is_bad")).drop(*_DIAGNOSTIC_COLUMNS)


def skip_bad_files(records: DataFrame, file_key: str = "delivery_id") -> DataFrame:
    """Keep only records from files that contain no bad records."""
    bad_files = records.filter("is_bad").select(file_key).distinct()
    return join_aggregates(records, bad_files, [file_key], "left_anti").drop(
        *_DIAGNOSTIC_COLUMNS
    )
