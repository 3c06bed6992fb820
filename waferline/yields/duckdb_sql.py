"""DuckDB SQL reference implementations of the yield reports, used by the tests."""

from waferline.operators.duckdb_sql import (
    IS_MAIN_SENSOR,
    PASS_KEY,
    WITH_PASS_READINGS,
    WITH_STEPS,
    WITH_WAFER_YIELDS,
    elapsed,
)

_WITH_STATION_VISITS = f"""{WITH_STEPS}, {WITH_WAFER_YIELDS},
visits AS (
    SELECT DISTINCT wafer_id, wafer_yield, step_id, equipment_id
    FROM steps JOIN wafer_yields USING (wafer_id)
    WHERE step_id IS NOT NULL AND equipment_id IS NOT NULL
)"""

_WITH_BATCH_WAFERS = f"""{WITH_WAFER_YIELDS},
wafers AS (
    SELECT batch_id, wafer_id, min(final_yield_percentage) AS wafer_yield,
        bool_or(failure_reason_code <> 'None') AS failed, max(dt) AS dt
    FROM valid_results WHERE batch_id IS NOT NULL GROUP BY batch_id, wafer_id
)"""

DAILY_YIELD_TREND = f"""
WITH {WITH_WAFER_YIELDS},
daily AS (SELECT dt, wafer_id, min(final_yield_percentage) AS value FROM valid_results GROUP BY ALL)
SELECT dt, count(*) AS wafer_count, avg(value) AS avg_yield, min(value) AS min_yield,
    median(value) AS median_yield,
    (SELECT avg(value) FROM daily WHERE dt = today.dt - 1) AS previous_avg_yield,
    (SELECT avg(value) FROM daily WHERE dt BETWEEN today.dt - 6 AND today.dt) AS avg_yield_7d
FROM daily today GROUP BY dt
"""

BATCH_YIELD_SUMMARY = f"""
WITH {_WITH_BATCH_WAFERS}
SELECT batch_id, count(*) AS wafer_count, count(*) FILTER (failed) AS failed_count,
    avg(wafer_yield) AS avg_yield, stddev(wafer_yield) AS stddev_yield,
    min(wafer_yield) AS min_yield, first(wafer_id ORDER BY wafer_yield, wafer_id) AS worst_wafer_id,
    max(dt) AS last_dt
FROM wafers GROUP BY batch_id
"""

LOW_YIELD_OUTLIERS = f"""
WITH {_WITH_BATCH_WAFERS},
centred AS (SELECT *, median(wafer_yield) OVER (PARTITION BY batch_id) AS batch_median FROM wafers)
SELECT batch_id, wafer_id, wafer_yield, batch_median,
    batch_median - 3 * 1.4826 * median(abs(wafer_yield - batch_median)) OVER batch AS lower_limit,
    count(*) OVER batch AS batch_size
FROM centred WINDOW batch AS (PARTITION BY batch_id)
QUALIFY wafer_yield < lower_limit AND batch_size >= 5
"""

FAILURE_LOSS_PARETO = f"""
WITH {WITH_WAFER_YIELDS},
wafers AS (
    SELECT failure_reason_code, final_yield_percentage AS value
    FROM valid_results WHERE failure_reason_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wafer_id ORDER BY value, failure_reason_code) = 1
),
baseline AS (SELECT coalesce(avg(value), 100) FROM wafers WHERE failure_reason_code = 'None'),
reasons AS (
    SELECT failure_reason_code, count(*) AS wafer_count, avg(value) AS avg_yield,
        sum(greatest((FROM baseline) - value, 0)) AS lost_points
    FROM wafers WHERE failure_reason_code <> 'None' GROUP BY failure_reason_code
)
SELECT *, row_number() OVER by_loss AS loss_rank,
    sum(lost_points) OVER by_loss / nullif(sum(lost_points) OVER (), 0) AS cumulative_share
FROM reasons WINDOW by_loss AS (ORDER BY round(lost_points, 6) DESC, failure_reason_code)
"""

YIELD_ROLLUP = f"""
WITH {WITH_STEPS}, {WITH_WAFER_YIELDS},
weeks AS (
    SELECT wafer_id, date_trunc('week', min(dt))::DATE AS week_start FROM valid_results GROUP BY ALL
),
visits AS (
    FROM steps JOIN wafer_yields USING (wafer_id) JOIN weeks USING (wafer_id)
    JOIN dim_equipment USING (equipment_id)
),
members AS (
    SELECT 'tool' AS grain, week_start, tool_type, equipment_id, wafer_id, wafer_yield FROM visits
    UNION SELECT 'type', week_start, tool_type, NULL, wafer_id, wafer_yield FROM visits
    UNION SELECT 'week', week_start, NULL, NULL, wafer_id, wafer_yield FROM visits
    UNION SELECT 'all', NULL, NULL, NULL, wafer_id, wafer_yield FROM visits
)
SELECT grain, week_start, tool_type, equipment_id, count(*) AS wafer_count,
    avg(wafer_yield) AS avg_yield, min(wafer_yield) AS min_yield
FROM members GROUP BY ALL
"""

TOOL_COMMONALITY = f"""
WITH {_WITH_STATION_VISITS},
sides AS (
    SELECT step_id, stations.equipment_id, wafer_id, wafer_yield AS value,
        bool_or(visits.equipment_id = stations.equipment_id) AS own
    FROM (SELECT DISTINCT step_id, equipment_id FROM visits) stations JOIN visits USING (step_id)
    GROUP BY ALL
)
SELECT step_id, equipment_id, count(*) FILTER (own) AS tool_wafers,
    count(*) FILTER (NOT own) AS other_wafers, avg(value) FILTER (own) AS tool_avg_yield,
    avg(value) FILTER (NOT own) AS other_avg_yield,
    (tool_avg_yield - other_avg_yield) / nullif(sqrt(
        var_samp(value) FILTER (own) / tool_wafers + var_samp(value) FILTER (NOT own) / other_wafers
    ), 0) AS t_score,
    coalesce(t_score < -3, false) AS is_suspect
FROM sides GROUP BY step_id, equipment_id
"""

TOOL_PAIR_YIELD = f"""
WITH {_WITH_STATION_VISITS},
rated AS (SELECT *, avg(wafer_yield) OVER (PARTITION BY step_id, equipment_id) AS alone FROM visits)
SELECT a.step_id AS step_a, a.equipment_id AS tool_a, b.step_id AS step_b, b.equipment_id AS tool_b,
    count(*) AS wafer_count, avg(a.wafer_yield) AS avg_yield,
    max(a.alone + b.alone)
        - (SELECT avg(wafer_yield) FROM wafer_yields SEMI JOIN visits USING (wafer_id))
        AS expected_yield
FROM rated a JOIN rated b ON a.wafer_id = b.wafer_id AND a.step_id < b.step_id
GROUP BY step_a, tool_a, step_b, tool_b
"""

YIELD_BY_TOOL_MODEL = f"""
WITH {WITH_STEPS}, {WITH_WAFER_YIELDS},
runs AS (
    SELECT wafer_id, wafer_yield, s.equipment_id, start_time,
        if(update_id IS NULL, d.model_name, u.model_name) AS model_name
    FROM steps s JOIN wafer_yields USING (wafer_id)
    LEFT JOIN dim_equipment d ON d.equipment_id = s.equipment_id
    LEFT JOIN equipment_updates u ON u.equipment_id = s.equipment_id AND changed_at <= start_time
    WHERE s.equipment_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY wafer_id, s.equipment_id, start_time ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT equipment_id, model_name, count(*) AS wafer_count, avg(wafer_yield) AS avg_yield,
    min(earliest) AS first_run, max(latest) AS last_run
FROM (
    SELECT * EXCLUDE (start_time), min(start_time) AS earliest, max(start_time) AS latest
    FROM runs GROUP BY ALL
)
GROUP BY ALL
"""

PARAMETER_YIELD_CORRELATION = f"""
WITH {WITH_PASS_READINGS}, {WITH_WAFER_YIELDS},
pass_levels AS (
    SELECT {PASS_KEY}, 'duration' AS parameter, {elapsed("start_time", "end_time")} AS level FROM passes
    UNION ALL
    SELECT {PASS_KEY}, sensor_name, avg(sensor_value)
    FROM pass_readings WHERE {IS_MAIN_SENSOR} GROUP BY ALL
),
points AS (
    SELECT step_id, parameter, wafer_id, wafer_yield AS y, avg(level) AS x
    FROM pass_levels JOIN wafer_yields USING (wafer_id) GROUP BY ALL
)
SELECT step_id, parameter, count(*) AS wafer_count, unnest(
    CASE WHEN count(*) >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN struct_pack(
        correlation := corr(y, x), slope := regr_slope(y, x), intercept := regr_intercept(y, x)
    ) END
)
FROM points GROUP BY step_id, parameter
"""

ETCH_PROCESS_WINDOW = f"""
WITH {WITH_STEPS}, {WITH_WAFER_YIELDS},
etches AS (
    SELECT wafer_id, equipment_id, start_time, end_time, avg(sensor_value) AS pressure
    FROM steps JOIN sensor_readings USING (wafer_id, equipment_id)
    WHERE step_name = 'Etch' AND reading_time BETWEEN start_time AND end_time
        AND sensor_name = 'Pressure_Torr' AND isfinite(sensor_value)
    GROUP BY ALL
)
SELECT floor(round(pressure, 6) * 2) / 2 AS pressure_from,
    (epoch_us(end_time) - epoch_us(start_time)) // 10000000 * 10 AS duration_from,
    count(*) AS etch_count, count(DISTINCT wafer_id) AS wafer_count,
    avg(wafer_yield) AS avg_yield, min(wafer_yield) AS min_yield
FROM etches JOIN wafer_yields USING (wafer_id) GROUP BY ALL
"""
