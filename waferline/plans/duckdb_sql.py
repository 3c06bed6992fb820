"""DuckDB reference queries that the tests use to verify the output of the batch jobs."""

from waferline.operators.duckdb_sql import WITH_STEPS
from waferline.sources.duckdb_sql import (
    ROUTE_LAKE_KEYS,
    WITH_CSV_LINES,
    WITH_DIMENSION_RECORDS,
    WITH_LOG_RECORDS,
    WITH_SENSOR_RECORDS,
    WITH_YIELD_RECORDS,
)

LAND_RAW_FEEDS = f"""
SELECT delivery_id, site_id, lake_key,
    CASE WHEN turn = 1 THEN 'landed' WHEN may_replace THEN 'replaced' ELSE 'refused' END AS outcome,
    turn = if(may_replace, turns, 1) AS is_stored, strlen(file_text) AS size_bytes
FROM (
    SELECT *, row_number() OVER (same_key ORDER BY delivered_at, delivery_id) AS turn,
        count(*) OVER same_key AS turns
    FROM ({ROUTE_LAKE_KEYS}) JOIN feed_files USING (delivery_id, site_id)
    WINDOW same_key AS (PARTITION BY site_id, lake_key)
)
"""

SCAN_SKIP_BAD_FILES = f"""
WITH {WITH_CSV_LINES}, {WITH_SENSOR_RECORDS}
SELECT delivery_id,
    CASE WHEN record_count = 0 THEN 'empty' WHEN bad_count > 0 THEN 'skipped' ELSE 'loaded' END
        AS status,
    record_count, bad_count, if(bad_count = 0, record_count, 0) AS loaded_rows
FROM (
    SELECT delivery_id, count(is_bad) AS record_count, count(*) FILTER (is_bad) AS bad_count
    FROM feed_files LEFT JOIN sensor_records USING (delivery_id)
    WHERE starts_with(file_name, 'sensor_readings_') GROUP BY ALL
)
"""

LOAD_DIMENSIONS = f"""
WITH {WITH_CSV_LINES}, {WITH_DIMENSION_RECORDS},
flawless AS (FROM dimension_records QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY delivery_id))
SELECT site_id, delivery_id, file_name, equipment_id, tool_type, model_name, install_date,
    process_step_id, step_name, target_duration_sec
FROM flawless JOIN feed_files USING (delivery_id, file_name)
QUALIFY rank() OVER (
    PARTITION BY site_id, file_name ORDER BY delivered_at DESC, delivery_id DESC
) = 1
"""

IS_DAILY_FEED = """file_name IN (
    strftime(dt, 'sensor_readings_%Y%m%d.csv'), strftime(dt, 'yield_results_%Y%m%d.csv'),
    strftime(dt, 'wafer_logs_%Y%m%d.json')
)"""

WITH_INVALID_DELIVERIES = f"""
{WITH_CSV_LINES}, {WITH_SENSOR_RECORDS}, {WITH_YIELD_RECORDS}, {WITH_LOG_RECORDS},
flawed AS (
    SELECT delivery_id FROM sensor_records WHERE is_bad
    UNION SELECT delivery_id FROM yield_records WHERE is_bad
    UNION SELECT delivery_id FROM log_records WHERE is_bad
)"""

# Metrics per site and day. Requires a `loaded` CTE listing the deliveries to include.
WITH_SITE_FACTS = """
steps AS (FROM log_records JOIN loaded USING (delivery_id) WHERE flow_position IS NOT NULL),
readings AS (FROM sensor_records JOIN loaded USING (delivery_id, dt)),
pressures AS (
    SELECT site_id, dt, wafer_id, step_id, equipment_id, avg(sensor_value) AS pressure
    FROM steps JOIN readings USING (site_id, dt, wafer_id, equipment_id)
    WHERE reading_time BETWEEN start_time AND end_time AND sensor_name = 'Pressure_Torr'
        AND isfinite(sensor_value)
    GROUP BY ALL
),
measurements AS (
    SELECT site_id, dt, count(*) AS measurement_rows,
        avg(pressure) FILTER (step_name = 'Etch') AS etch_pressure
    FROM steps LEFT JOIN pressures USING (site_id, dt, wafer_id, step_id, equipment_id) GROUP BY ALL
),
yields AS (
    SELECT site_id, dt, count(*) AS yield_rows,
        avg(final_yield_percentage) FILTER (isfinite(final_yield_percentage)) AS avg_yield
    FROM yield_records JOIN loaded USING (delivery_id, dt) GROUP BY ALL
)"""

DELIVERIES_TO_WAREHOUSE = f"""
WITH {WITH_INVALID_DELIVERIES},
accepted AS (
    SELECT delivery_id, site_id, dt FROM feed_files
    WHERE {IS_DAILY_FEED}
    QUALIFY file_text <> '' AND row_number() OVER (
        PARTITION BY site_id, dt, file_name ORDER BY delivered_at, delivery_id
    ) = 1
),
statuses AS (
    SELECT site_id, dt, CASE
        WHEN count(delivery_id) < 3 THEN 'incomplete'
        WHEN bool_or(delivery_id IN (FROM flawed)) THEN 'rejected'
        ELSE 'loaded'
    END AS status
    FROM (SELECT DISTINCT site_id, dt FROM feed_files) LEFT JOIN accepted USING (site_id, dt)
    GROUP BY site_id, dt
),
loaded AS (FROM accepted JOIN statuses USING (site_id, dt) WHERE status = 'loaded'),
{WITH_SITE_FACTS}
SELECT site_id, dt, status, coalesce(yield_rows, 0) AS yield_rows,
    coalesce(measurement_rows, 0) AS measurement_rows, avg_yield, etch_pressure
FROM statuses LEFT JOIN yields USING (site_id, dt) LEFT JOIN measurements USING (site_id, dt)
"""

COMPACT_SENSOR_READINGS = """
SELECT reading_time, equipment_id, wafer_id, sensor_name, sensor_value,
    reading_time::DATE AS reading_date, min(dt) AS first_dt, count(*) AS copies
FROM sensor_readings GROUP BY ALL
"""

EXPIRE_SENSOR_HISTORY = """
SELECT tier, equipment_id, sensor_name, date_trunc('hour', reading_time) AS hour_start,
    count(*) AS row_count, count(value) AS value_count, avg(value) AS avg_value,
    min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value
FROM (
    SELECT *, if(max(dt) OVER () - dt >= 7, 'summary', 'raw') AS tier,
        if(isfinite(sensor_value), sensor_value, NULL) AS value
    FROM sensor_readings
) GROUP BY ALL
"""

MERGE_WAFER_YIELD = """
SELECT wafer_id, batch_id, final_yield_percentage, failure_reason_code,
    min(dt) OVER wafer AS first_dt, dt AS last_dt,
    first(final_yield_percentage) OVER (wafer ORDER BY dt, final_yield_percentage) AS first_yield
FROM yield_results WHERE wafer_id IS NOT NULL AND final_yield_percentage BETWEEN 0 AND 100
WINDOW wafer AS (PARTITION BY wafer_id)
QUALIFY row_number() OVER (
    wafer ORDER BY dt DESC, final_yield_percentage, failure_reason_code, batch_id
) = 1
"""

MERGE_EQUIPMENT_HISTORY = """
WITH descriptions AS (
    SELECT equipment_id, tool_type, model_name, NULL AS valid_from FROM dim_equipment
    UNION ALL
    SELECT equipment_id, tool_type, model_name, changed_at FROM equipment_updates
    QUALIFY row_number() OVER (PARTITION BY equipment_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    FROM descriptions WINDOW tool AS (PARTITION BY equipment_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER tool = 1 OR tool_type IS DISTINCT FROM lag(tool_type) OVER tool
        OR model_name IS DISTINCT FROM lag(model_name) OVER tool
)
SELECT equipment_id, (row_number() OVER tool)::INT AS version_no, changes.tool_type,
    changes.model_name, install_date, valid_from, lead(valid_from) OVER tool AS valid_to,
    valid_to IS NULL AS is_current
FROM changes LEFT JOIN dim_equipment USING (equipment_id)
WINDOW tool AS (PARTITION BY equipment_id ORDER BY valid_from NULLS FIRST)
"""

MERGE_LATE_READINGS = f"""
WITH {WITH_STEPS},
covered AS (
    SELECT wafer_id, step_id, equipment_id, sensor_name, reading_time, sensor_value,
        min(readings.dt) > min(steps.dt) AS is_late
    FROM sensor_readings readings JOIN steps USING (wafer_id, equipment_id)
    WHERE reading_time BETWEEN start_time AND end_time AND step_id IS NOT NULL
        AND sensor_name IS NOT NULL AND isfinite(sensor_value)
    GROUP BY ALL
)
SELECT wafer_id, step_id, equipment_id, sensor_name, count(*) AS reading_count,
    count(*) FILTER (is_late) AS late_count, avg(sensor_value) AS avg_value,
    max(sensor_value) AS max_value, stddev(sensor_value) AS stddev_value
FROM covered GROUP BY ALL
"""
