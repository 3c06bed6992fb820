"""Schema definitions for all tables. All timestamps are timezone-naive."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from waferline.fab import MAIN_SENSORS

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the named nullable columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Records as they appear in the daily feed files.
SENSOR_FEED = struct(
    reading_time=TIME,
    equipment_id=TEXT,
    wafer_id=TEXT,
    sensor_name=TEXT,
    sensor_value=DOUBLE,
)
YIELD_FEED = struct(
    wafer_id=TEXT,
    batch_id=TEXT,
    final_yield_percentage=DOUBLE,
    failure_reason_code=TEXT,
)
PROCESS_STEP = struct(
    step_id=INT,
    step_name=TEXT,
    equipment_id=TEXT,
    start_time=TIME,
    end_time=TIME,
    duration_sec=INT,
)
WAFER_FEED = struct(
    wafer_id=TEXT,
    batch_id=TEXT,
    start_time=TIME,
    end_time=TIME,
    process_flow=ArrayType(PROCESS_STEP),
)

# The feed schemas plus `dt`, the run date of the source feed.
SENSOR_READINGS = struct(*SENSOR_FEED, dt=DATE)
YIELD_RESULTS = struct(*YIELD_FEED, dt=DATE)
WAFER_LOGS = struct(*WAFER_FEED, dt=DATE)

DIM_EQUIPMENT = struct(
    equipment_id=TEXT, tool_type=TEXT, model_name=TEXT, install_date=DATE
)
DIM_PROCESS_STEPS = struct(
    process_step_id=BIGINT, step_name=TEXT, target_duration_sec=INT
)
DIMENSIONS = {"dim_equipment": DIM_EQUIPMENT, "dim_process_steps": DIM_PROCESS_STEPS}

YIELD_FACT = "fact_wafer_yield"
PROCESS_FACT = "fact_process_measurements"
FACT_STATISTICS = ("avg", "max", "stddev")


def fact_schemas(sensors: Iterable[str]) -> dict[str, StructType]:
    """Return both fact table schemas. The process fact has one column per sensor and statistic."""
    step_schema = struct(
        wafer_id=TEXT,
        step_id=INT,
        step_name=TEXT,
        equipment_id=TEXT,
        duration_sec=INT,
        dt=DATE,
    )
    stat_columns = {
        f"{sensor}_{stat}": DOUBLE for sensor in sensors for stat in FACT_STATISTICS
    }
    return {
        YIELD_FACT: YIELD_RESULTS,
        PROCESS_FACT: struct(*step_schema, **stat_columns),
    }


def sensors_of(columns: Iterable[str]) -> list[str]:
    """Extract sensor names from the column names of a process fact table."""
    return [name.removesuffix("_avg") for name in columns if name.endswith("_avg")]


FACT_SCHEMAS = fact_schemas(MAIN_SENSORS)

EQUIPMENT_UPDATES = struct(
    update_id=BIGINT,
    changed_at=TIME,
    model_name=TEXT,
    tool_type=TEXT,
    equipment_id=TEXT,
)
FEED_FILES = struct(
    delivery_id=BIGINT,
    site_id=TEXT,
    dt=DATE,
    file_name=TEXT,
    delivered_at=TIME,
    file_text=TEXT,
)
PILOT_STEPS = struct(
    record_id=BIGINT,
    batch_no=BIGINT,
    slot_no=INT,
    wafer_start=TIME,
    step_id=BIGINT,
    step_name=TEXT,
    equipment_id=TEXT,
    duration_sec=INT,
    base_yield=DOUBLE,
    yield_loss=DOUBLE,
    is_anomaly=BOOLEAN,
)
PILOT_SAMPLES = struct(
    batch_no=BIGINT,
    slot_no=INT,
    equipment_id=TEXT,
    sample_time=TEXT,
    day_label=TEXT,
    pressure_torr=DOUBLE,
    rf_power_w=DOUBLE,
    gas_flow_sccm=DOUBLE,
)
