"""DuckDB reference queries that the tests use to validate the dashboard's data sets."""

from waferline.operators.duckdb_sql import (
    FLATTEN_PROCESS_STEPS,
    WITH_PROCESS_FACT,
    WITH_STEPS,
)

ETCH_YIELD_VIEW = f"""
WITH {WITH_PROCESS_FACT}
SELECT yield_results.dt, final_yield_percentage, failure_reason_code, tool_type, duration_sec,
    Pressure_Torr_avg AS avg_Pressure_Torr_avg
FROM yield_results JOIN process_fact USING (wafer_id) JOIN dim_equipment USING (equipment_id)
WHERE step_name = 'Etch'
"""

_PANEL_METRICS = """
    count(*) AS row_count,
    avg(final_yield_percentage) FILTER (isfinite(final_yield_percentage)) AS avg_yield,
    avg(avg_Pressure_Torr_avg) AS avg_pressure
"""

DASHBOARD_REFRESH = f"""
WITH etch AS ({ETCH_YIELD_VIEW})
SELECT 'kpi' AS panel, 'all' AS label, {_PANEL_METRICS} FROM etch
UNION ALL
SELECT 'trend', tool_type, {_PANEL_METRICS} FROM etch GROUP BY tool_type
UNION ALL
SELECT 'scatter', failure_reason_code, {_PANEL_METRICS} FROM etch
WHERE tool_type = 'Etcher' GROUP BY failure_reason_code
UNION ALL
SELECT 'failures', failure_reason_code, {_PANEL_METRICS} FROM etch
WHERE failure_reason_code <> 'None' GROUP BY failure_reason_code
"""

AVERAGE_YIELD = """
SELECT count(*) AS row_count, count(value) AS value_count, avg(value) AS avg_yield,
    printf('%.2f%%', avg(value)) AS avg_yield_text
FROM (
    SELECT if(isfinite(final_yield_percentage), final_yield_percentage, NULL) AS value
    FROM yield_results
)
"""

YIELD_OVER_TIME = f"""
WITH {WITH_STEPS}
SELECT yield_results.dt, tool_type, final_yield_percentage
FROM yield_results JOIN steps USING (wafer_id) JOIN dim_equipment USING (equipment_id)
"""

PRESSURE_VS_YIELD = f"""
SELECT avg_Pressure_Torr_avg, final_yield_percentage, failure_reason_code
FROM ({ETCH_YIELD_VIEW}) WHERE tool_type = 'Etcher'
"""

FAILURE_COUNTS = """
SELECT failure_reason_code, count(*) AS failure_count
FROM yield_results WHERE failure_reason_code <> 'None' GROUP BY ALL
"""

FAILURES_BY_FREQUENCY = f"""
SELECT *, row_number() OVER (ORDER BY failure_count DESC, failure_reason_code) AS frequency_rank
FROM ({FAILURE_COUNTS})
"""

FILTER_FAILURES = "FROM yield_results WHERE failure_reason_code IS DISTINCT FROM 'None'"

FILTER_STEP = f"FROM ({FLATTEN_PROCESS_STEPS}) WHERE step_name = 'Etch'"

JOIN_EQUIPMENT = f"""
SELECT equipment_id, logged.* EXCLUDE (equipment_id), tool_type
FROM ({FLATTEN_PROCESS_STEPS}) logged JOIN dim_equipment USING (equipment_id)
"""

FILTER_TOOL_TYPE = f"FROM ({JOIN_EQUIPMENT}) WHERE tool_type = 'Etcher'"

JOIN_YIELD_MEASUREMENTS = f"""
WITH {WITH_PROCESS_FACT}
FROM yield_results JOIN (SELECT * EXCLUDE (dt) FROM process_fact) USING (wafer_id)
"""

FORMAT_PERCENT = """
SELECT wafer_id, dt, final_yield_percentage,
    TRY_CAST(final_yield_percentage::VARCHAR AS DECIMAL(38, 2)) || '%' AS yield_text
FROM yield_results
"""
