"""DuckDB SQL reference implementations of the scans and exports, used to verify them in tests."""

from waferline.operators.duckdb_sql import STEP_TIMELINE, strict_date, strict_time


def _parse_double(expr: str) -> str:
    pattern = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS DOUBLE), NULL)"
    )


def _parse_integer(expr: str, sql_type: str) -> str:
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def _format_iso_timestamp(expr: str) -> str:
    return f"replace(strftime({expr}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


WITH_CSV_LINES = r"""
csv_lines AS (
    SELECT * EXCLUDE (line), [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line,
            generate_subscripts(lines, 1)::INT AS line_no
        FROM (
            SELECT * EXCLUDE (file_text), regexp_split_to_array(file_text, '\r?\n') AS lines
            FROM feed_files WHERE NOT starts_with(file_name, 'wafer_logs_')
        )
    )
    WHERE line <> ''
)"""

WITH_SENSOR_RECORDS = f"""
sensor_records AS (
    SELECT delivery_id, dt, {strict_time("fields[1]")} AS reading_time, fields[2] AS equipment_id,
        fields[3] AS wafer_id, fields[4] AS sensor_name, {_parse_double("fields[5]")} AS sensor_value,
        len(fields) <> 5 OR (fields[1] IS NULL) <> (reading_time IS NULL)
            OR (fields[5] IS NULL) <> (sensor_value IS NULL) AS is_bad
    FROM csv_lines WHERE starts_with(file_name, 'sensor_readings_') AND line_no > 1
)"""

WITH_YIELD_RECORDS = f"""
yield_texts AS (
    SELECT delivery_id, dt, header, fields,
        fields[list_position(header, 'final_yield_percentage')] AS yield_text
    FROM csv_lines JOIN (
        SELECT delivery_id, [lower(name) FOR name IN fields] AS header
        FROM csv_lines WHERE line_no = 1
    ) USING (delivery_id)
    WHERE starts_with(file_name, 'yield_results_') AND line_no > 1
),
yield_records AS (
    SELECT delivery_id, dt, fields[list_position(header, 'wafer_id')] AS wafer_id,
        fields[list_position(header, 'batch_id')] AS batch_id,
        {_parse_double("yield_text")} AS final_yield_percentage,
        fields[list_position(header, 'failure_reason_code')] AS failure_reason_code,
        len(fields) <> len(header) OR (yield_text IS NULL) <> (final_yield_percentage IS NULL)
            OR NOT list_has_any(
                header, ['wafer_id', 'batch_id', 'final_yield_percentage', 'failure_reason_code']
            ) AS is_bad
    FROM yield_texts
)"""

WITH_DIMENSION_RECORDS = f"""
dimension_records AS (
    SELECT delivery_id, file_name, line_no, fields[1] AS equipment_id, fields[2] AS tool_type,
        fields[3] AS model_name, {strict_date("fields[4]")} AS install_date,
        len(fields) <> 4 OR (fields[4] IS NULL) <> (install_date IS NULL) AS is_bad
    FROM csv_lines WHERE file_name = 'dim_equipment.csv' AND line_no > 1
    UNION ALL BY NAME
    SELECT delivery_id, file_name, line_no, {_parse_integer("fields[1]", "BIGINT")} AS process_step_id,
        fields[2] AS step_name, {_parse_integer("fields[3]", "INT")} AS target_duration_sec,
        len(fields) <> 3 OR (fields[1] IS NULL) <> (process_step_id IS NULL)
            OR (fields[3] IS NULL) <> (target_duration_sec IS NULL) AS is_bad
    FROM csv_lines WHERE file_name = 'dim_process_steps.csv' AND line_no > 1
)"""

WITH_LOG_RECORDS = rf"""
log_texts AS (
    SELECT delivery_id, unnest(CASE
        WHEN NOT regexp_matches(file_text, '^\s*\[') THEN string_split(file_text, chr(10))
        WHEN json_valid(file_text) THEN json_extract_string(file_text, '$[*]')
        ELSE [file_text]
    END) AS text
    FROM feed_files WHERE starts_with(file_name, 'wafer_logs_')
),
log_elements AS (
    SELECT delivery_id, log, unnest(if(len(flow) > 0, flow, [NULL])) AS step,
        unnest(range(1, len(flow) + 1))::INT AS flow_position
    FROM (
        SELECT delivery_id, TRY_CAST(text AS JSON) AS log,
            json_extract(log, '$.process_flow[*]') AS flow
        FROM log_texts WHERE regexp_matches(text, '\S')
    )
),
log_records AS (
    SELECT delivery_id, log ->> 'wafer_id' AS wafer_id, log ->> 'batch_id' AS batch_id,
        {strict_time("log ->> 'start_time'")} AS wafer_start,
        {strict_time("log ->> 'end_time'")} AS wafer_end,
        flow_position, {_parse_integer("step ->> 'step_id'", "INT")} AS step_id,
        step ->> 'step_name' AS step_name, step ->> 'equipment_id' AS equipment_id,
        {strict_time("step ->> 'start_time'")} AS start_time,
        {strict_time("step ->> 'end_time'")} AS end_time,
        {_parse_integer("step ->> 'duration_sec'", "INT")} AS duration_sec,
        log IS NULL
            OR ((log ->> 'start_time') IS NULL) <> (wafer_start IS NULL)
            OR ((log ->> 'end_time') IS NULL) <> (wafer_end IS NULL)
            OR ((step ->> 'step_id') IS NULL) <> (step_id IS NULL)
            OR ((step ->> 'start_time') IS NULL) <> (start_time IS NULL)
            OR ((step ->> 'end_time') IS NULL) <> (end_time IS NULL)
            OR ((step ->> 'duration_sec') IS NULL) <> (duration_sec IS NULL) AS is_bad
    FROM log_elements
)"""

SCAN_SENSOR_CSV = f"""
WITH {WITH_CSV_LINES}, {WITH_SENSOR_RECORDS}
SELECT * EXCLUDE (is_bad) FROM sensor_records WHERE NOT is_bad
"""

SCAN_YIELD_CSV = f"""
WITH {WITH_CSV_LINES}, {WITH_YIELD_RECORDS}
SELECT * EXCLUDE (is_bad) FROM yield_records WHERE NOT is_bad
"""

SCAN_WAFER_JSON = f"""
WITH {WITH_LOG_RECORDS}
SELECT * EXCLUDE (is_bad) FROM log_records
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY delivery_id)
"""

SCAN_DIMENSION_CSV = (
    f"WITH {WITH_CSV_LINES}, {WITH_DIMENSION_RECORDS} FROM dimension_records"
)

ROUTE_LAKE_KEYS = """
SELECT delivery_id, site_id,
    CASE WHEN contains(file_name, 'dim_') THEN 'dimensions/' || file_name
        ELSE 'transactional/' || split_part(file_name, '_', 1) || '/dt=' || dt || '/' || file_name
    END AS lake_key,
    contains(file_name, 'dim_') AS may_replace
FROM feed_files
"""

FORMAT_DATE_TIME = f"""
SELECT delivery_id, strftime(dt, '%Y%m%d') AS file_date,
    {_format_iso_timestamp("delivered_at")} AS delivered_text
FROM feed_files
"""

EXPORT_SENSOR_CSV = f"""
SELECT 'sensor_readings_' || strftime(dt, '%Y%m%d') AS feed_name,
    {_format_iso_timestamp("reading_time")} AS time_text, nullif(equipment_id, '') AS equipment_id,
    nullif(wafer_id, '') AS wafer_id, nullif(sensor_name, '') AS sensor_name, sensor_value
FROM sensor_readings
"""

NEST_WAFER_LOGS = f"""
SELECT wafer_id, batch_id, first(start_time ORDER BY step_id, record_id) AS start_time,
    last(end_time ORDER BY step_id, record_id) AS end_time, count(*) AS step_count,
    last(timeline.start_time ORDER BY step_id, record_id) AS last_step_start,
    string_agg(concat(step_id, ':', step_name, ':', equipment_id), '>' ORDER BY step_id, record_id)
        AS flow_text
FROM ({STEP_TIMELINE}) timeline JOIN pilot_steps USING (record_id, step_id)
GROUP BY wafer_id, batch_id
"""

APPEND_DIMENSION_ROWS = """
SELECT equipment_id, update_id, tool_type, model_name, install_date, changed_at
FROM (FROM dim_equipment UNION ALL BY NAME FROM equipment_updates)
"""

ALIGN_COLUMNS_BY_NAME = """
SELECT equipment_id, tool_type, model_name, NULL::DATE AS install_date FROM equipment_updates
"""
