"""DuckDB SQL reference implementations of the sensor analyses, used to verify results in tests."""

from waferline.operators.duckdb_sql import (
    IS_MAIN_SENSOR,
    PASS_KEY,
    WITH_BLAMED_PASSES,
    WITH_PASS_READINGS,
    elapsed,
)

_WITH_BANDED_READINGS = """
bands (sensor_name, low, high) AS (
    VALUES ('Pressure_Torr', 49, 51), ('RF_Power_W', 990, 1010), ('Gas_Flow_sccm', 97.5, 102.5)
),
banded AS (
    FROM sensor_readings JOIN bands USING (sensor_name)
    WHERE equipment_id IS NOT NULL AND reading_time IS NOT NULL AND isfinite(sensor_value)
)"""

SENSOR_CONTROL_CHART = f"""
WITH {WITH_PASS_READINGS},
points AS (
    SELECT *, row_number() OVER chart AS point_no,
        abs(avg_value - lag(avg_value) OVER chart) AS moving_range
    FROM (
        SELECT {PASS_KEY}, sensor_name, avg(sensor_value) AS avg_value
        FROM pass_readings WHERE {IS_MAIN_SENSOR} GROUP BY ALL
    )
    WINDOW chart AS (
        PARTITION BY equipment_id, sensor_name ORDER BY start_time, end_time, wafer_id, step_id
    )
),
limits AS (
    SELECT equipment_id, sensor_name, median(avg_value) AS centre,
        median(moving_range) / 0.954 AS sigma
    FROM points GROUP BY ALL
)
SELECT {PASS_KEY}, sensor_name, avg_value, centre, sigma,
    coalesce(abs(avg_value - centre) > 3 * sigma + 1e-9, false) AS beyond_limits,
    count(*) OVER recent = 8 AND (
        min(avg_value) OVER recent > centre + 1e-9 OR max(avg_value) OVER recent < centre - 1e-9
    ) AS in_run
FROM points JOIN limits USING (equipment_id, sensor_name)
WINDOW recent AS (PARTITION BY equipment_id, sensor_name ORDER BY point_no ROWS 7 PRECEDING)
"""

PROCESS_CAPABILITY = f"""
WITH {_WITH_BANDED_READINGS}
SELECT equipment_id, sensor_name, date_trunc('week', reading_time)::DATE AS week_start,
    count(*) AS reading_count,
    count(*) FILTER (sensor_value NOT BETWEEN low AND high) AS outside_count,
    avg(sensor_value) AS avg_value, stddev(sensor_value) AS stddev_value,
    (high - low) / nullif(6 * stddev_value, 0) AS pp,
    least(high - avg_value, avg_value - low) / nullif(3 * stddev_value, 0) AS ppk
FROM banded GROUP BY equipment_id, sensor_name, week_start, low, high
"""

SENSOR_ALARM_THRESHOLDS = f"""
WITH {WITH_PASS_READINGS}, {WITH_BLAMED_PASSES}, {_WITH_BANDED_READINGS},
peaks AS (
    SELECT {PASS_KEY}, sensor_name, is_blamed, max(abs(sensor_value - (low + high) / 2)) AS threshold
    FROM pass_readings JOIN blamed_passes USING ({PASS_KEY}) JOIN bands USING (sensor_name) GROUP BY ALL
),
trials AS (
    SELECT step_id, sensor_name, count(*) FILTER (is_blamed) OVER signal AS blamed_count,
        count(*) FILTER (NOT is_blamed) OVER signal AS other_count, threshold,
        1 - count(*) FILTER (is_blamed) OVER quiet / blamed_count AS caught_share,
        1 - count(*) FILTER (NOT is_blamed) OVER quiet / other_count AS false_alarm_share
    FROM peaks
    WINDOW signal AS (PARTITION BY step_id, sensor_name),
        quiet AS (PARTITION BY step_id, sensor_name ORDER BY threshold)
)
FROM trials WHERE blamed_count > 0 AND other_count > 0
QUALIFY row_number() OVER (
    PARTITION BY step_id, sensor_name ORDER BY caught_share - false_alarm_share DESC, threshold
) = 1
"""

SENSOR_DRIFT_ALARMS = f"""
WITH {_WITH_BANDED_READINGS},
levels AS (
    SELECT equipment_id, sensor_name, date_trunc('hour', reading_time) AS hour_start, low, high,
        count(*) AS reading_count, median(sensor_value) AS median_value
    FROM banded GROUP BY ALL
)
SELECT equipment_id, sensor_name, hour_start, reading_count, median_value,
    list_reduce(history, lambda level, value: 0.8 * level + 0.2 * value, (low + high) / 2)
        AS smoothed,
    abs(smoothed - (low + high) / 2) > (high - low) / 4 + 1e-9 AS is_alarm
FROM (
    SELECT *,
        list(median_value) OVER (PARTITION BY equipment_id, sensor_name ORDER BY hour_start)
            AS history
    FROM levels
)
"""

PRESSURE_EXCURSIONS = """
WITH timed AS (
    FROM sensor_readings
    WHERE wafer_id IS NOT NULL AND equipment_id IS NOT NULL AND reading_time IS NOT NULL
        AND isfinite(sensor_value)
),
samples AS (
    SELECT wafer_id, equipment_id, reading_time, max(sensor_value) AS pressure
    FROM timed WHERE sensor_name = 'Pressure_Torr' GROUP BY ALL
),
highs AS (
    SELECT *, lag(pressure) OVER in_time > 51
        AND reading_time <= lag(reading_time) OVER in_time + INTERVAL 60 SECOND AS follows
    FROM samples WINDOW in_time AS (PARTITION BY wafer_id, equipment_id ORDER BY reading_time)
    QUALIFY pressure > 51
),
episodes AS (
    SELECT wafer_id, equipment_id, min(reading_time) AS first_time, max(reading_time) AS last_time,
        count(*) AS sample_count, max(pressure) AS peak_pressure
    FROM (
        SELECT *, sum(if(follows, 0, 1))
            OVER (PARTITION BY wafer_id, equipment_id ORDER BY reading_time) AS episode
        FROM highs
    )
    GROUP BY wafer_id, equipment_id, episode
)
SELECT *, (
    SELECT min(sensor_value) FROM timed
    WHERE wafer_id = episodes.wafer_id AND equipment_id = episodes.equipment_id
        AND sensor_name = 'RF_Power_W' AND reading_time BETWEEN first_time AND last_time
) AS min_power
FROM episodes
"""

TOOL_MATCHING = f"""
WITH typed AS (
    SELECT equipment_id, sensor_name, tool_type, sensor_value
    FROM sensor_readings JOIN dim_equipment USING (equipment_id)
    WHERE {IS_MAIN_SENSOR} AND isfinite(sensor_value)
),
sides AS (
    SELECT tools.*, sensor_value, tools.equipment_id = typed.equipment_id AS own
    FROM (SELECT DISTINCT equipment_id, sensor_name, tool_type FROM typed) tools
    JOIN typed USING (sensor_name, tool_type)
),
shares AS (
    SELECT *, sum(own::INT) OVER upto / sum(own::INT) OVER tool AS own_share,
        sum(1 - own::INT) OVER upto / nullif(sum(1 - own::INT) OVER tool, 0) AS peer_share
    FROM sides
    WINDOW tool AS (PARTITION BY equipment_id, sensor_name),
        upto AS (PARTITION BY equipment_id, sensor_name ORDER BY sensor_value)
)
SELECT equipment_id, sensor_name, tool_type, count(*) FILTER (own) AS reading_count,
    count(*) FILTER (NOT own) AS peer_count, median(sensor_value) FILTER (own) AS median_value,
    median(sensor_value) FILTER (NOT own) AS peer_median,
    max(abs(own_share - peer_share)) AS ks_distance
FROM shares GROUP BY ALL
"""

SENSOR_COVERAGE = f"""
WITH {WITH_PASS_READINGS},
traces AS (
    SELECT *, unnest(['Pressure_Torr', 'RF_Power_W', 'Gas_Flow_sccm']) AS sensor_name FROM passes
),
moments AS (
    SELECT *, unnest([start_time, end_time]) AS reading_time FROM traces
    UNION ALL BY NAME
    FROM pass_readings WHERE {IS_MAIN_SENSOR}
),
judged AS (
    SELECT {PASS_KEY}, sensor_name, count(DISTINCT sensor_value) AS levels,
        count(DISTINCT reading_time) FILTER (sensor_value IS NOT NULL) AS times, max(gap) AS silence
    FROM (
        SELECT *, {elapsed("lag(reading_time) OVER trace", "reading_time")} AS gap
        FROM moments WINDOW trace AS (PARTITION BY {PASS_KEY}, sensor_name ORDER BY reading_time)
    )
    GROUP BY ALL
)
SELECT equipment_id, start_time::DATE AS start_date, sensor_name, count(*) AS pass_count,
    count(*) FILTER (times = 0) AS silent_count,
    count(*) FILTER (times >= 5 AND levels = 1) AS stuck_count, max(silence) AS longest_gap_sec
FROM judged GROUP BY ALL
"""

ALIGN_SENSOR_TRACES = f"""
WITH {WITH_PASS_READINGS},
grid AS (
    SELECT *, unnest(generate_series(0, floor({elapsed("start_time", "end_time")})::BIGINT, 15))
        AS offset_sec
    FROM passes
),
latest AS (
    FROM grid JOIN pass_readings USING ({PASS_KEY})
    WHERE reading_time <= start_time + to_seconds(offset_sec)
    QUALIFY row_number() OVER (
        PARTITION BY {PASS_KEY}, offset_sec, sensor_name ORDER BY reading_time DESC, sensor_value DESC
    ) = 1
)
SELECT {PASS_KEY}, offset_sec,
    max(sensor_value) FILTER (sensor_name = 'Pressure_Torr') AS pressure,
    max(sensor_value) FILTER (sensor_name = 'RF_Power_W') AS rf_power,
    max(sensor_value) FILTER (sensor_name = 'Gas_Flow_sccm') AS gas_flow
FROM grid LEFT JOIN latest USING ({PASS_KEY}, offset_sec) GROUP BY ALL
"""

TRACE_SHAPE_SUMMARY = f"""
WITH {WITH_PASS_READINGS},
points AS (
    SELECT {PASS_KEY}, sensor_name, epoch_us(reading_time) - epoch_us(start_time) AS x,
        max(sensor_value) AS y
    FROM pass_readings WHERE sensor_name IS NOT NULL GROUP BY ALL
)
SELECT {PASS_KEY}, sensor_name, count(*) AS point_count,
    sum((x - x_before) * (y + y_before) / 2) / (max(x) - min(x)) AS weighted_avg,
    if(point_count > 1, avg(y) + regr_slope(y, x) * (min(x) - avg(x)), NULL) AS trend_start,
    if(point_count > 1, avg(y) + regr_slope(y, x) * (max(x) - avg(x)), NULL) AS trend_end,
    max(abs(y - y_before)) AS max_jump
FROM (
    SELECT *, lag(x) OVER trace AS x_before, lag(y) OVER trace AS y_before
    FROM points WINDOW trace AS (PARTITION BY {PASS_KEY}, sensor_name ORDER BY x)
)
GROUP BY {PASS_KEY}, sensor_name
"""

GOLDEN_TRACE_DEVIATION = f"""
WITH {WITH_PASS_READINGS},
phased AS (
    SELECT *, least(9, 10 * (epoch_us(reading_time) - epoch_us(start_time))
        // (epoch_us(end_time) - epoch_us(start_time))) AS phase
    FROM pass_readings WHERE start_time < end_time AND {IS_MAIN_SENSOR}
)
SELECT {PASS_KEY}, sensor_name, count(*) AS reading_count,
    sqrt(avg((sensor_value - golden) ** 2)) AS rms_deviation,
    max(abs(sensor_value - golden)) AS max_deviation
FROM (
    SELECT *, median(sensor_value) OVER (PARTITION BY step_id, sensor_name, phase) AS golden
    FROM phased
)
GROUP BY ALL
"""

SENSOR_VARIATION_SOURCES = f"""
WITH {WITH_PASS_READINGS}
SELECT step_id, sensor_name, count(*) AS reading_count, var_pop(sensor_value) AS total_variance,
    avg((sensor_value - tool_mean) ** 2) AS within_tool_variance,
    avg((sensor_value - day_mean) ** 2) AS within_day_variance,
    avg((sensor_value - pass_mean) ** 2) AS within_pass_variance
FROM (
    SELECT *, avg(sensor_value) OVER (PARTITION BY step_id, sensor_name, equipment_id) AS tool_mean,
        avg(sensor_value) OVER (PARTITION BY step_id, sensor_name, equipment_id, start_time::DATE)
            AS day_mean,
        avg(sensor_value) OVER (PARTITION BY {PASS_KEY}, sensor_name) AS pass_mean
    FROM pass_readings WHERE sensor_name IS NOT NULL
)
GROUP BY ALL
"""
