"""DuckDB SQL reference implementations of the core transformations, used to verify them in tests.

Constants prefixed with `WITH_` are common table expressions (CTEs) reused by other queries.
"""

from waferline.fab import MAIN_SENSORS

PASS_KEY = "wafer_id, step_id, equipment_id, start_time, end_time"
IS_MAIN_SENSOR = f"sensor_name IN {MAIN_SENSORS}"
PILOT_BATCH = "'B-' || (1000 + batch_no)"
PILOT_WAFER = f"'W-' || {PILOT_BATCH} || '-' || (100 + slot_no)"


def strict_time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS TIMESTAMP), NULL)"


def strict_date(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), TRY_CAST({expr} AS DATE), NULL)"


def elapsed(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


WITH_STEPS = """
steps AS (
    SELECT wafer_id, batch_id, dt, flow_position, step.*
    FROM (
        SELECT *, unnest(process_flow) AS step,
            generate_subscripts(process_flow, 1)::INT AS flow_position
        FROM wafer_logs
    )
)"""

WITH_PASSES = f"""{WITH_STEPS},
passes AS (
    SELECT DISTINCT {PASS_KEY} FROM steps
    WHERE wafer_id IS NOT NULL AND step_id IS NOT NULL AND equipment_id IS NOT NULL
        AND start_time <= end_time
)"""

WITH_PASS_READINGS = f"""{WITH_PASSES},
pass_readings AS (
    SELECT {PASS_KEY}, reading_time, sensor_name, sensor_value
    FROM passes JOIN sensor_readings USING (wafer_id, equipment_id)
    WHERE reading_time BETWEEN start_time AND end_time AND isfinite(sensor_value)
)"""

WITH_BLAMED_PASSES = f"""
blamed_passes AS (
    SELECT {PASS_KEY}, count(failure_reason_code) > 0 AS is_blamed
    FROM passes
    JOIN (SELECT *, step_name || '_Anomaly' AS reason FROM steps) USING ({PASS_KEY})
    LEFT JOIN (SELECT *, failure_reason_code AS reason FROM yield_results) USING (wafer_id, reason)
    GROUP BY ALL
)"""

WITH_WAFER_YIELDS = """
valid_results AS (
    FROM yield_results WHERE wafer_id IS NOT NULL AND final_yield_percentage BETWEEN 0 AND 100
),
wafer_yields AS (
    SELECT wafer_id, min(final_yield_percentage) AS wafer_yield FROM valid_results GROUP BY ALL
)"""

WITH_MATCHES = f"""{WITH_STEPS},
matches AS (
    SELECT dt, wafer_id, equipment_id, step_id, step_name, start_time,
        reading_time, sensor_name, sensor_value
    FROM steps JOIN sensor_readings USING (dt, wafer_id, equipment_id)
    WHERE reading_time BETWEEN start_time AND end_time
)"""

_SENSOR_CELLS = ",\n".join(
    f"{stat}(sensor_value) FILTER (sensor_name = '{sensor}') AS {sensor}_{stat}"
    for sensor in MAIN_SENSORS
    for stat in ("avg", "max", "stddev")
)

WITH_PROCESS_FACT = f"""{WITH_MATCHES},
pools AS (
    SELECT dt, wafer_id, step_id, equipment_id, {_SENSOR_CELLS}
    FROM matches WHERE isfinite(sensor_value) GROUP BY ALL
),
process_fact AS (
    FROM (SELECT wafer_id, step_id, step_name, equipment_id, duration_sec, dt FROM steps)
    LEFT JOIN pools USING (dt, wafer_id, step_id, equipment_id)
)"""

ETCH_SIGNATURES = f"""
WITH {WITH_STEPS}
SELECT wafer_id,
    avg(sensor_value) FILTER (sensor_name = 'Pressure_Torr') AS pressure,
    avg(sensor_value) FILTER (sensor_name = 'RF_Power_W') AS rf_power,
    avg(sensor_value) FILTER (sensor_name = 'Gas_Flow_sccm') AS gas_flow
FROM sensor_readings r
WHERE isfinite(sensor_value) AND EXISTS (
    FROM steps s
    WHERE step_name = 'Etch' AND s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id
        AND reading_time BETWEEN start_time AND end_time
)
GROUP BY ALL
"""

EXPLODE_PROCESS_FLOW = f"WITH {WITH_STEPS} FROM steps"

FLATTEN_PROCESS_STEPS = (
    f"WITH {WITH_STEPS} SELECT * EXCLUDE (batch_id, flow_position) FROM steps"
)

INTERVAL_JOIN_READINGS = f"WITH {WITH_MATCHES} FROM matches"

SENSOR_STEP_STATS = f"""
WITH {WITH_MATCHES}
SELECT dt, wafer_id, step_id, equipment_id, sensor_name, count(value) AS value_count,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
    stddev(value) AS stddev_value
FROM (SELECT *, if(isfinite(sensor_value), sensor_value, NULL) AS value FROM matches)
GROUP BY ALL
"""

FACT_PROCESS_MEASUREMENTS = f"WITH {WITH_PROCESS_FACT} FROM process_fact"

PIVOT_SENSOR_STATS = f"""
WITH {WITH_MATCHES},
cells AS (
    SELECT dt, wafer_id, step_id, equipment_id, lower(sensor_name) AS sensor,
        [avg(sensor_value), max(sensor_value), stddev(sensor_value)] AS figures
    FROM matches WHERE sensor_name IS NOT NULL AND isfinite(sensor_value) GROUP BY ALL
),
wide_rows AS (SELECT DISTINCT dt, wafer_id, step_id, equipment_id FROM cells)
SELECT column_name, count(value) AS filled_rows,
    (SELECT count(*) FROM wide_rows) - count(value) AS null_rows, avg(value) AS column_mean
FROM (
    SELECT sensor || unnest(['_avg', '_max', '_stddev']) AS column_name, unnest(figures) AS value
    FROM cells
)
GROUP BY column_name
"""

FINAL_WAFER_YIELD = """
SELECT wafer_id, batch_id, value AS final_yield_percentage, failure_reason_code, dt,
    count(*) OVER (PARTITION BY wafer_id, batch_id) AS snapshot_count
FROM (
    SELECT *, if(isfinite(final_yield_percentage), final_yield_percentage, NULL) AS value
    FROM yield_results WHERE wafer_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY wafer_id, batch_id ORDER BY value, dt DESC, failure_reason_code
) = 1
"""

STEP_TIMELINE = f"""
SELECT record_id, {PILOT_BATCH} AS batch_id, {PILOT_WAFER} AS wafer_id, step_id, duration_sec,
    origin + to_seconds(done - coalesce(duration_sec, 0)) AS start_time,
    origin + to_seconds(done) AS end_time
FROM (
    SELECT *, min(wafer_start) OVER wafer AS origin,
        sum(coalesce(duration_sec, 0)) OVER (wafer ORDER BY step_id, record_id)::BIGINT AS done
    FROM pilot_steps WINDOW wafer AS (PARTITION BY batch_no, slot_no)
)
"""

RUNNING_YIELD = """
SELECT record_id, batch_no, slot_no, step_id,
    CASE WHEN isfinite(base_yield)
        THEN greatest(base_yield - sum(if(isfinite(yield_loss), yield_loss, 0)) OVER so_far, 0)
    END AS yield_after,
    coalesce(
        last_value(if(is_anomaly, step_name, NULL) IGNORE NULLS) OVER so_far || '_Anomaly', 'None'
    ) AS failure_reason_code
FROM pilot_steps WINDOW so_far AS (PARTITION BY batch_no, slot_no ORDER BY step_id, record_id)
"""

UNPIVOT_SENSOR_SAMPLES = f"""
SELECT {strict_time("sample_time")} AS reading_time, equipment_id, {PILOT_WAFER} AS wafer_id,
    unnest(['Pressure_Torr', 'RF_Power_W', 'Gas_Flow_sccm']) AS sensor_name,
    unnest([pressure_torr, rf_power_w, gas_flow_sccm]) AS sensor_value,
    {strict_date("day_label")} AS dt
FROM pilot_samples
"""

BUILD_IDENTIFIERS = f"""
SELECT DISTINCT batch_no, slot_no, {PILOT_BATCH} AS batch_id, {PILOT_WAFER} AS wafer_id
FROM pilot_steps
"""

PARSE_TIMESTAMP = f"""
SELECT batch_no, slot_no, sample_time, {strict_time("sample_time")} AS reading_time
FROM pilot_samples
"""

PARSE_DATE = f"""
SELECT batch_no, slot_no, day_label, {strict_date("day_label")} AS dt FROM pilot_samples
"""
