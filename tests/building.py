"""Helpers for building test input rows and tables."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waferline.fab import PRESSURE
from waferline.sources.tables import TABLES, create_small_df

# Start of the hour skipped by the daylight saving time transition in New York.
START = datetime(2025, 3, 9, 2)
NAN, INFINITY = float("nan"), float("inf")
PARTS = 3


def day(offset: int = 0) -> date:
    return START.date() + timedelta(days=offset)


def at(second: float | None) -> datetime | None:
    return None if second is None else START + timedelta(seconds=second)


def make_reading(second, value, sensor=PRESSURE, wafer="W1", tool="T1", on=0) -> tuple:
    return at(second), tool, wafer, sensor, value, day(on)


def step(start, end, step_id=3, name="Etch", tool="T1") -> tuple:
    return step_id, name, tool, at(start), at(end), int(end - start)


def log(*steps, wafer="W1", batch="B1", on=0) -> tuple:
    return wafer, batch, at(0), at(3600), list(steps), day(on)


def result(value, reason="None", wafer="W1", batch="B1", on=0) -> tuple:
    return wafer, batch, value, reason, day(on)


def make_delivery(delivery_id, name, text, second=0, site="S1", on=0) -> tuple:
    return delivery_id, site, day(on), name, at(second), text


def make_table_df(spark: SparkSession, name: str, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, TABLES[name])


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = TABLES[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write history tables as multi-file Parquet datasets. Omitted tables are written empty."""
    for name in TABLES:
        for part in range(PARTS if name in rows_by_table else 1):
            path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, name, rows_by_table.get(name, [])[part::PARTS])
    return str(output_dir)
