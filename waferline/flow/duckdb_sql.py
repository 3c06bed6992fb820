"""DuckDB SQL reference implementations of the line-flow reports, used for comparison in tests."""

from waferline.operators.duckdb_sql import (
    PASS_KEY,
    WITH_BLAMED_PASSES,
    WITH_PASSES,
    WITH_STEPS,
    WITH_WAFER_YIELDS,
    elapsed,
)

_WITH_LOGS = """
logs AS MATERIALIZED (
    SELECT row_number() OVER () AS log_no, * FROM (SELECT DISTINCT * EXCLUDE (dt) FROM wafer_logs)
),
elements AS (
    SELECT log_no, position, unnest(process_flow[position])
    FROM (SELECT *, generate_subscripts(process_flow, 1) AS position FROM logs)
)"""

STEP_DURATION_VS_TARGET = f"""
WITH {_WITH_LOGS}
SELECT step_id, equipment_id, target_duration_sec, count(*) AS run_count,
    avg(duration_sec) AS avg_sec, quantile_cont(duration_sec::DOUBLE, 0.95) AS p95_sec,
    sum((duration_sec > 1.1 * target_duration_sec)::INT)::BIGINT AS over_count,
    sum((duration_sec < 0.9 * target_duration_sec)::INT)::BIGINT AS under_count
FROM elements LEFT JOIN dim_process_steps ON step_id = process_step_id
WHERE step_id IS NOT NULL AND equipment_id IS NOT NULL AND duration_sec > 0 GROUP BY ALL
"""

_WITH_TRANSITIONS = f"""{_WITH_LOGS},
moves AS (
    SELECT log_no, lag(step_id) OVER route AS from_step_id, step_id AS to_step_id, equipment_id,
        {elapsed("lag(end_time) OVER route", "start_time")} AS wait
    FROM elements WHERE step_id IS NOT NULL AND start_time <= end_time
    WINDOW route AS (PARTITION BY log_no ORDER BY start_time, position)
)"""

QUEUE_TIME_YIELD = f"""
WITH {_WITH_TRANSITIONS}, {WITH_WAFER_YIELDS},
waits AS (
    SELECT wafer_id, from_step_id, to_step_id, max(wait) AS longest
    FROM moves JOIN logs USING (log_no) WHERE wait >= 0 GROUP BY ALL
)
SELECT from_step_id, to_step_id,
    list_max([edge FOR edge IN [0, 30, 120, 600, 3600] IF edge <= longest]) AS wait_from_sec,
    count(*) AS wafer_count, avg(wafer_yield) AS avg_yield,
    stddev(wafer_yield) / sqrt(count(*)) AS standard_error
FROM waits JOIN wafer_yields USING (wafer_id) GROUP BY ALL
"""

STEP_QUEUE_TIMES = f"""
WITH {_WITH_TRANSITIONS}
SELECT from_step_id, to_step_id, equipment_id, count(*) AS move_count,
    count(*) FILTER (wait < 0) AS overlap_count, avg(wait) FILTER (wait >= 0) AS avg_wait_sec,
    median(wait) FILTER (wait >= 0) AS median_wait_sec, max(wait) FILTER (wait >= 0) AS max_wait_sec
FROM moves WHERE from_step_id IS NOT NULL GROUP BY ALL
"""

WAFER_CYCLE_TIME = f"""
WITH {_WITH_LOGS},
trips AS (
    SELECT end_time::DATE AS finish_date, {elapsed("start_time", "end_time")} AS length,
        coalesce(list_sum([greatest(step.duration_sec, 0) FOR step IN process_flow]), 0) AS work
    FROM logs WHERE start_time <= end_time
)
SELECT finish_date, count(*) AS log_count, avg(length) AS avg_cycle_sec,
    quantile_cont(length, 0.9) AS p90_cycle_sec, avg(work) AS avg_processing_sec,
    sum(length) / nullif(sum(work), 0) AS flow_factor
FROM trips GROUP BY ALL
"""

ROUTE_VARIANTS = f"""
WITH {_WITH_LOGS}, {WITH_WAFER_YIELDS},
taken AS (
    SELECT log_no, list(step_id ORDER BY start_time, position) AS ids
    FROM elements WHERE step_id IS NOT NULL AND start_time IS NOT NULL GROUP BY log_no
),
trips AS (
    SELECT coalesce(ids, []) AS path, wafer_id, count(*) AS copies
    FROM logs LEFT JOIN taken USING (log_no) GROUP BY ALL
),
standard AS (
    SELECT coalesce(list(process_step_id ORDER BY process_step_id), []) FROM dim_process_steps
)
SELECT coalesce(array_to_string(path, '>'), '') AS route, sum(copies)::BIGINT AS log_count,
    path = (FROM standard) AS is_standard, len(path) - len(list_distinct(path)) AS rework_steps,
    (SELECT count(*) FROM dim_process_steps WHERE NOT list_contains(path, process_step_id))
        AS skipped_steps,
    avg(wafer_yield) AS avg_yield
FROM trips LEFT JOIN wafer_yields USING (wafer_id) GROUP BY path
"""

TOOL_UTILIZATION = f"""
WITH {WITH_PASSES},
stays AS (
    SELECT equipment_id, day::DATE AS work_date, greatest(start_time, day) AS enters,
        least(end_time, day + INTERVAL 1 DAY) AS leaves
    FROM (
        SELECT *, unnest(generate_series(start_time::DATE, end_time::DATE, INTERVAL 1 DAY)) AS day
        FROM passes
    )
    WHERE enters < leaves
),
loads AS (
    SELECT *, sum(change) OVER in_time AS running,
        {elapsed("moment", "lead(moment) OVER in_time")} AS lasts
    FROM (SELECT *, unnest([enters, leaves]) AS moment, unnest([1, -1]) AS change FROM stays)
    WINDOW in_time AS (PARTITION BY equipment_id, work_date ORDER BY moment)
)
SELECT equipment_id, work_date, count(*) FILTER (change = 1) AS pass_count,
    sum(lasts) FILTER (running > 0) AS busy_sec, busy_sec / 86400 AS utilization,
    max(running)::BIGINT AS peak_passes
FROM loads GROUP BY equipment_id, work_date
"""

TOOL_RELIABILITY = f"""
WITH {WITH_PASSES}, {WITH_BLAMED_PASSES},
gaps AS (
    SELECT equipment_id, {elapsed("lag(start_time) OVER tool", "start_time")} / 3600 AS gap
    FROM (SELECT DISTINCT equipment_id, start_time FROM blamed_passes WHERE is_blamed)
    WINDOW tool AS (PARTITION BY equipment_id ORDER BY start_time)
)
SELECT equipment_id, count(*) AS pass_count, count(*) FILTER (is_blamed) AS blamed_count,
    blamed_count / pass_count AS blamed_share,
    (SELECT avg(gap) FROM gaps WHERE equipment_id = runs.equipment_id) AS mean_hours_between,
    (SELECT median(gap) FROM gaps WHERE equipment_id = runs.equipment_id) AS median_hours_between
FROM blamed_passes runs GROUP BY equipment_id
"""

FIRST_WAFER_EFFECT = f"""
WITH {WITH_PASSES}, {WITH_BLAMED_PASSES},
waits AS (
    SELECT *, {elapsed("max(end_time) OVER earlier", "start_time")} AS idle FROM blamed_passes
    WINDOW earlier AS (
        PARTITION BY equipment_id ORDER BY start_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT equipment_id,
    if(idle < 0, 0, list_max([edge FOR edge IN [0, 60, 600, 3600, 14400] IF edge <= idle]))
        AS idle_from_sec,
    count(*) AS pass_count, count(*) FILTER (is_blamed) AS blamed_count,
    avg(is_blamed::INT) AS blamed_share
FROM waits GROUP BY ALL
"""

HOURLY_WORK_IN_PROGRESS = """
WITH trips AS (
    SELECT date_trunc('hour', start_time) AS first_hour, date_trunc('hour', end_time) AS last_hour
    FROM (SELECT DISTINCT wafer_id, start_time, end_time FROM wafer_logs)
    WHERE wafer_id IS NOT NULL AND start_time <= end_time
)
SELECT hour_start, (SELECT count(*) FROM trips WHERE first_hour = hour_start) AS started,
    (SELECT count(*) FROM trips WHERE last_hour = hour_start) AS finished,
    (SELECT count(*) FROM trips WHERE first_hour <= hour_start AND hour_start < last_hour)
        AS in_progress
FROM (
    SELECT unnest(generate_series(min(first_hour), max(last_hour), INTERVAL 1 HOUR)) AS hour_start
    FROM trips
)
"""

WAFERS_AT_RISK = f"""
WITH {WITH_PASSES},
spikes AS (
    SELECT equipment_id, reading_time, max(sensor_value) AS peak FROM sensor_readings
    WHERE sensor_name = 'Pressure_Torr' AND isfinite(sensor_value) AND sensor_value > 51
    GROUP BY ALL
)
SELECT {PASS_KEY}, max(reading_time) AS last_spike_time,
    arg_max(peak, reading_time) AS last_spike_value, count(*) AS spike_count
FROM passes JOIN spikes USING (equipment_id)
WHERE reading_time < start_time AND reading_time >= start_time - INTERVAL 1800 SECOND GROUP BY ALL
"""

CONTAMINATION_SPREAD = f"""
WITH RECURSIVE {WITH_PASSES},
placed AS (
    SELECT *,
        row_number() OVER (ORDER BY start_time, end_time, wafer_id, step_id, equipment_id) AS place
    FROM passes
),
moves AS (
    SELECT place, lead(place) OVER (PARTITION BY wafer_id ORDER BY place) AS target, 0 AS price
    FROM placed
    UNION ALL
    SELECT place, lead(place) OVER (PARTITION BY equipment_id ORDER BY place), 1 FROM placed
),
exposed AS (
    SELECT place, 0 AS paid
    FROM placed JOIN steps USING ({PASS_KEY}) JOIN yield_results USING (wafer_id)
    WHERE step_name = 'Etch' AND failure_reason_code = 'Etch_Anomaly'
    UNION
    SELECT target, paid + price FROM exposed JOIN moves USING (place) WHERE paid + price <= 3
)
SELECT wafer_id, min(paid) AS handovers, count(DISTINCT place) AS exposed_passes,
    min(start_time) AS first_exposed
FROM exposed JOIN placed USING (place) GROUP BY ALL
"""

FAILURE_INCIDENTS = f"""
WITH RECURSIVE {WITH_STEPS},
blamed AS (
    FROM steps SEMI JOIN yield_results results
        ON results.wafer_id = steps.wafer_id AND failure_reason_code = step_name || '_Anomaly'
),
links AS (
    SELECT a.wafer_id, b.wafer_id AS other FROM blamed a JOIN blamed b USING (equipment_id)
    WHERE abs({elapsed("a.start_time", "b.start_time")}) <= 1800
    UNION
    SELECT a.wafer_id, b.wafer_id FROM blamed a JOIN blamed b USING (batch_id, step_name)
),
reached AS (
    SELECT wafer_id, wafer_id AS origin FROM blamed
    UNION
    SELECT other, origin FROM reached JOIN links USING (wafer_id)
)
SELECT wafer_id, min(origin) AS incident_id, count(*) AS incident_size FROM reached GROUP BY ALL
"""
