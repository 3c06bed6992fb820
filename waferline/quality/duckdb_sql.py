"""The audits stated plainly in DuckDB SQL, which the tests compare them with."""

from waferline.fab import MAIN_SENSORS
from waferline.operators.duckdb_sql import IS_MAIN_SENSOR, WITH_PASSES, WITH_STEPS
from waferline.sources.duckdb_sql import WITH_CSV_LINES, WITH_DIMENSION_RECORDS

WITH_ARRIVALS = """
arrivals AS (
    SELECT site_id, dt,
        min(delivered_at) FILTER (file_name = strftime(dt, 'sensor_readings_%Y%m%d.csv'))
            AS sensor_at,
        min(delivered_at) FILTER (file_name = strftime(dt, 'yield_results_%Y%m%d.csv')) AS yield_at,
        min(delivered_at) FILTER (file_name = strftime(dt, 'wafer_logs_%Y%m%d.json')) AS wafer_at
    FROM feed_files WHERE file_text <> '' GROUP BY site_id, dt
),
ready_days AS (
    SELECT *, greatest(sensor_at, yield_at, wafer_at) AS ready_at FROM arrivals
    WHERE sensor_at IS NOT NULL AND yield_at IS NOT NULL AND wafer_at IS NOT NULL
)"""

FEED_COMPLETENESS = f"""
WITH {WITH_ARRIVALS},
calendar AS (
    SELECT site_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM feed_files GROUP BY site_id
)
SELECT site_id, dt, arrivals.sensor_at IS NOT NULL AS has_sensor,
    arrivals.yield_at IS NOT NULL AS has_yield, arrivals.wafer_at IS NOT NULL AS has_wafer,
    ready_at IS NOT NULL AS ready, ready_at,
    coalesce(arrivals.sensor_at > dt + INTERVAL '1 day 1800 seconds', true) AS sensor_timed_out
FROM calendar LEFT JOIN arrivals USING (site_id, dt) LEFT JOIN ready_days USING (site_id, dt)
"""

FEED_LATENESS = """
WITH delays AS (
    SELECT 'sensor_readings' AS feed, dt - reading_time::DATE AS delay FROM sensor_readings
    UNION ALL
    SELECT 'wafer_logs', dt - end_time::DATE FROM wafer_logs
)
SELECT DISTINCT feed, delay::INT AS days_late,
    count(*) OVER (PARTITION BY feed, delay) AS row_count,
    cume_dist() OVER (PARTITION BY feed ORDER BY delay) AS arrived_share
FROM delays WHERE delay IS NOT NULL
"""

VALIDATE_SENSOR_READINGS = f"""
SELECT *, CASE
    WHEN reading_time IS NULL THEN 'no_time'
    WHEN coalesce(wafer_id, '') = '' THEN 'no_wafer'
    WHEN equipment_id IS NULL OR equipment_id NOT IN (SELECT equipment_id FROM dim_equipment)
        THEN 'unknown_tool'
    WHEN coalesce(sensor_name, '') = '' THEN 'no_sensor'
    WHEN sensor_value IS NULL OR NOT isfinite(sensor_value) THEN 'no_value'
    WHEN sensor_value < 0 AND {IS_MAIN_SENSOR} THEN 'negative_value'
END AS reason
FROM sensor_readings WHERE reason IS NOT NULL
"""

VALIDATE_WAFER_LOGS = """
WITH elements AS (
    SELECT dt, wafer_id, unnest(process_flow[position]),
        process_flow[position - 1].end_time AS previous_end
    FROM (SELECT *, generate_subscripts(process_flow, 1) AS position FROM wafer_logs)
),
issues AS (
    SELECT dt, wafer_id, 'no_wafer' AS issue FROM wafer_logs WHERE wafer_id IS NULL
    UNION ALL
    SELECT dt, wafer_id, 'no_flow' FROM wafer_logs WHERE coalesce(len(process_flow), 0) = 0
    UNION ALL
    SELECT dt, wafer_id, 'missing_field' FROM elements
    WHERE step_id IS NULL OR step_name IS NULL OR equipment_id IS NULL
        OR start_time IS NULL OR end_time IS NULL OR duration_sec IS NULL
    UNION ALL
    SELECT dt, wafer_id, 'reversed' FROM elements WHERE end_time < start_time
    UNION ALL
    SELECT dt, wafer_id, 'wrong_duration' FROM elements
    WHERE abs(epoch_us(end_time) - epoch_us(start_time) - duration_sec * 1e6) >= 1e6
    UNION ALL
    SELECT dt, wafer_id, 'unknown_tool' FROM elements ANTI JOIN dim_equipment USING (equipment_id)
    WHERE equipment_id IS NOT NULL
    UNION ALL
    SELECT dt, wafer_id, 'unknown_step'
    FROM elements ANTI JOIN dim_process_steps ON step_id = process_step_id WHERE step_id IS NOT NULL
    UNION ALL
    SELECT dt, wafer_id, 'wrong_name'
    FROM elements JOIN dim_process_steps route ON step_id = process_step_id
    WHERE elements.step_name <> route.step_name
    UNION ALL
    SELECT dt, wafer_id, 'out_of_order' FROM elements WHERE start_time < previous_end
)
SELECT *, count(*) AS issue_count FROM issues GROUP BY ALL
"""

UNMATCHED_READINGS = f"""
WITH {WITH_STEPS}
SELECT dt, equipment_id, outcome, count(*) AS reading_count, count(DISTINCT wafer_id) AS wafer_count
FROM (
    SELECT *, CASE
        WHEN wafer_id IS NULL OR equipment_id IS NULL OR reading_time IS NULL THEN 'missing_key'
        WHEN EXISTS (
            FROM steps s WHERE s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id
                AND reading_time BETWEEN start_time AND end_time AND s.dt = r.dt
        ) THEN 'matched'
        WHEN EXISTS (
            FROM steps s WHERE s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id
                AND reading_time BETWEEN start_time AND end_time
        ) THEN 'other_day'
        WHEN EXISTS (
            FROM steps s WHERE s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id
        ) THEN 'outside_step'
        WHEN EXISTS (FROM wafer_logs l WHERE l.wafer_id = r.wafer_id) THEN 'other_tool'
        ELSE 'no_log'
    END AS outcome
    FROM sensor_readings r
)
GROUP BY ALL
"""

RECONCILE_WAFER_FEEDS = """
WITH mentions AS (
    SELECT wafer_id, NULL AS batch_id, dt, 'sensor' AS feed FROM sensor_readings
    UNION ALL SELECT wafer_id, batch_id, dt, 'wafer' FROM wafer_logs
    UNION ALL SELECT wafer_id, batch_id, dt, 'yield' FROM yield_results
)
SELECT wafer_id, count(*) FILTER (feed = 'sensor') AS reading_rows,
    count(*) FILTER (feed = 'wafer') AS log_rows, count(*) FILTER (feed = 'yield') AS yield_rows,
    count(DISTINCT batch_id) AS batch_count, min(dt) AS first_dt, max(dt) AS last_dt,
    CASE
        WHEN least(reading_rows, log_rows, yield_rows) = 0 THEN 'incomplete'
        WHEN batch_count > 1 THEN 'conflict'
        WHEN log_rows > 1 OR yield_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM mentions WHERE wafer_id IS NOT NULL GROUP BY wafer_id
"""

REPAIR_SENSOR_READINGS = f"""
WITH {WITH_PASSES},
tools AS (
    SELECT lower(trim(equipment_id, ' ')) AS folded, min(equipment_id) AS tool FROM passes
    GROUP BY 1 HAVING count(DISTINCT equipment_id) = 1
),
named AS (
    SELECT r.*, coalesce(tool, equipment_id) AS new_tool,
        coalesce(sensor, sensor_name) AS new_sensor
    FROM sensor_readings r
    LEFT JOIN tools ON folded = lower(trim(equipment_id, ' '))
    LEFT JOIN (SELECT unnest({list(MAIN_SENSORS)}) AS sensor)
        ON lower(sensor) = lower(trim(sensor_name, ' '))
),
owned AS (
    SELECT *, (
        SELECT if(count(DISTINCT p.wafer_id) = 1, min(p.wafer_id), NULL) FROM passes p
        WHERE p.equipment_id = new_tool AND reading_time BETWEEN start_time AND end_time
    ) AS new_wafer
    FROM named WHERE wafer_id IS NULL
    UNION ALL SELECT *, wafer_id FROM named WHERE wafer_id IS NOT NULL
),
shifts AS (
    SELECT new_wafer, new_tool, reading_time,
        bool_or(reading_time + INTERVAL 1 HOUR BETWEEN start_time AND end_time)::INT
            - bool_or(reading_time - INTERVAL 1 HOUR BETWEEN start_time AND end_time)::INT AS hours
    FROM owned JOIN passes p ON p.wafer_id = new_wafer AND p.equipment_id = new_tool
    GROUP BY ALL
    HAVING NOT bool_or(
        reading_time BETWEEN start_time - INTERVAL 60 SECOND AND end_time + INTERVAL 60 SECOND
    )
)
SELECT reading_time + to_hours(coalesce(hours, 0)) AS reading_time, new_tool AS equipment_id,
    new_wafer AS wafer_id, new_sensor AS sensor_name, sensor_value, dt,
    coalesce(new_tool <> owned.equipment_id OR new_sensor <> owned.sensor_name, false)
        AS name_fixed,
    new_wafer IS DISTINCT FROM owned.wafer_id AS wafer_fixed,
    coalesce(hours, 0) <> 0 AS clock_fixed
FROM owned LEFT JOIN shifts USING (new_wafer, new_tool, reading_time)
"""

DIMENSION_CHANGE_LOG = f"""
WITH {WITH_CSV_LINES}, {WITH_DIMENSION_RECORDS},
flawless AS (FROM dimension_records QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY delivery_id)),
snapshots AS (
    SELECT delivery_id, site_id, file_name, delivered_at,
        lag(delivery_id) OVER (PARTITION BY site_id, file_name ORDER BY delivered_at, delivery_id)
            AS previous_id
    FROM feed_files WHERE delivery_id IN (SELECT delivery_id FROM flawless)
),
members AS (
    SELECT *, coalesce(equipment_id, process_step_id::VARCHAR) AS member_id,
        file_name = 'dim_equipment.csv' AS is_tool
    FROM flawless WHERE member_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, member_id)
),
cells AS (
    SELECT delivery_id, member_id,
        unnest(if(is_tool, ['tool_type', 'model_name', 'install_date'],
            ['step_name', 'target_duration_sec'])) AS field_name,
        unnest(if(is_tool, [tool_type, model_name, install_date::VARCHAR],
            [step_name, target_duration_sec::VARCHAR])) AS cell
    FROM members
),
earlier AS (
    SELECT s.delivery_id, member_id, field_name, cell AS old_value, true AS was_there
    FROM snapshots s JOIN cells c ON c.delivery_id = previous_id
)
SELECT delivery_id, site_id, file_name, delivered_at, member_id, field_name,
    CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old_value, cell AS new_value
FROM (SELECT *, true AS is_there FROM cells)
FULL JOIN earlier USING (delivery_id, member_id, field_name)
JOIN snapshots USING (delivery_id)
WHERE change_kind <> 'changed' OR old_value IS DISTINCT FROM new_value
"""
