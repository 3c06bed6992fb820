"""Test the pipeline from raw files to the warehouse using synthetic valid and corrupted files."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.building import day, make_table_df, result
from tests.comparison import collect_rows
from waferline import cli
from waferline.dashboard.view import warehouse_view
from waferline.schemas import YIELD_FACT, struct
from waferline.sources.layout import SENSOR, WAFER, YIELD, Layout, RawZone
from waferline.sources.tables import table
from waferline.sources.warehouse import Warehouse

DAYS = [day(0), day(1)]
SENSOR_HEADER = "timestamp,equipment_id,wafer_id,sensor_name,sensor_value\n"
YIELD_HEADER = "wafer_id,batch_id,final_yield_percentage,failure_reason_code\n"
ETCH = {
    "step_id": 3,
    "step_name": "Etch",
    "equipment_id": "T1",
    "start_time": "2025-03-09T02:00:00",
    "end_time": "2025-03-09T02:03:00.5",
    "duration_sec": 180,
}
LOG = {"wafer_id": "W1", "batch_id": "B1", "process_flow": [ETCH]}


def write_text_file(path: str, text: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text)


def populate_raw_zone(zone: RawZone) -> RawZone:
    """Write the dimension files and two days of feeds for one wafer.

    The first day's log is an indented JSON array; the second day's is JSON Lines.
    """
    for offset, log_json in enumerate([json.dumps([LOG], indent=2), json.dumps(LOG)]):
        record = f"2025-03-09T02:01:00,T1,W1,Pressure_Torr,{50 + offset}\n"
        write_text_file(zone.feed_path(SENSOR, day(offset)), SENSOR_HEADER + record)
        write_text_file(
            zone.feed_path(YIELD, day(offset)),
            YIELD_HEADER + f"W1,B1,{90 + offset},None\n",
        )
        write_text_file(zone.feed_path(WAFER, day(offset)), log_json)
    write_text_file(
        zone.dimension_path("dim_equipment"),
        'a,b,c,d\nT1,Etcher,"12"" kit",2020-01-01\n',
    )
    write_text_file(zone.dimension_path("dim_process_steps"), "a,b,c\n3,Etch,180\n")
    return zone


@pytest.fixture
def raw(tmp_path) -> RawZone:
    return populate_raw_zone(RawZone(str(tmp_path / "raw zone")))


@pytest.fixture
def processed(tmp_path) -> str:
    return str(tmp_path / "processed zone")


def collect_yields(fact_df) -> list[tuple]:
    return sorted(collect_rows(fact_df.select("dt", "final_yield_percentage")))


def test_feed_paths_match_layout():
    lake = RawZone("raw")
    flat = RawZone("raw", Layout.FLAT)
    file_name = "yield_results_20250309.csv"
    assert (
        lake.feed_path(YIELD, day())
        == f"raw/transactional/yield/dt=2025-03-09/{file_name}"
    )
    assert flat.feed_path(YIELD, day()) == f"raw/{file_name}"
    assert lake.dimension_path("dim_equipment") == "raw/dimensions/dim_equipment.csv"


LOG_LINE = json.dumps(LOG)
MALFORMED = {
    "unused value": (
        SENSOR,
        SENSOR_HEADER + "2025-03-09T02:01:00,T1,W1,Unused_Sensor,ERR\n",
    ),
    "suffixed number": (
        SENSOR,
        SENSOR_HEADER + "2025-03-09T02:01:00,T1,W1,Pressure_Torr,50f\n",
    ),
    "short record": (SENSOR, SENSOR_HEADER + "2025-03-09T02:01:00,T1\n"),
    "long record": (YIELD, YIELD_HEADER + "W1,B1,90,None,retry\n"),
    "unclosed quote": (
        YIELD,
        YIELD_HEADER + 'W1,B1,90,"open\nW2,B1,91,None\nW3,B1,92,None\n',
    ),
    "two unclosed quotes": (
        YIELD,
        YIELD_HEADER + 'W1,B1,90,"open\nW2,B1,91,"open too\n',
    ),
    "junk": (YIELD, "export not finished"),
    "not even a header": (YIELD, "\r\n\n"),
    "cut-off array": (WAFER, json.dumps([LOG], indent=2)[:-9]),
    "junk after an array": (WAFER, f"[{LOG_LINE}]\n[{LOG_LINE}] junk"),
    "array among lines": (WAFER, f"{LOG_LINE}\n[{LOG_LINE}]"),
    "two logs on a line": (WAFER, LOG_LINE + LOG_LINE),
    "unused time": (WAFER, json.dumps(LOG | {"end_time": "still running"})),
}


def get_parquet_mtimes(root: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(root).rglob("*.parquet")}


@pytest.mark.parametrize("layout", ["", "PARTITIONED BY (dt)"])
def test_partition_overwrite_rejects_table_it_would_truncate(spark, tmp_path, layout):
    warehouse = Warehouse.at(spark, str(tmp_path))
    table_name = f"{warehouse.database}.{YIELD_FACT}"
    spark.sql(
        f"CREATE TABLE {table_name} USING parquet {layout} AS SELECT 1 AS old, DATE '2020' AS dt"
    )
    with pytest.raises(ValueError, match="partitioned by dt"):
        warehouse.replace_days(
            YIELD_FACT, make_table_df(spark, "yield_results", result(90.0)), [day()]
        )
    assert warehouse.table(YIELD_FACT).first().old == 1


def test_new_catalog_recovers_existing_partitions(spark, tmp_path):
    for offset, database in enumerate(["yesterday", "today"]):
        warehouse = Warehouse(spark, database, str(tmp_path))
        yields_df = make_table_df(spark, "yield_results", result(90.0, on=offset))
        warehouse.replace_days(YIELD_FACT, yields_df, [day(offset)])
    assert collect_yields(warehouse.table(YIELD_FACT)) == [(day(0), 90), (day(1), 90)]


def test_dashboard_raises_when_warehouse_tables_are_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse_view(Warehouse.at(spark, str(tmp_path)))


def test_cli_runs_backfill_and_dashboard(spark, raw, processed, tmp_path):
    input_args = ["--raw-root", raw.root, "--dates"]
    assert (
        cli.main(["check-feeds", *input_args, f"{day(0)}..{day(2)}"])
        == cli.EXIT_FEEDS_MISSING
    )

    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "from_command_line",
    ]
    backfill_args = [
        "process-and-load",
        *warehouse_args,
        "--processed-root",
        processed,
        *input_args,
        *map(str, DAYS),
    ]
    assert cli.main(backfill_args) == 0
    assert (
        cli.main(["dashboard", *warehouse_args, "--output", str(tmp_path / "panels")])
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "panels/kpi")).first().avg_yield_text
        == "90.50%"
    )
