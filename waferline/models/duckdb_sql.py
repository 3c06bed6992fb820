"""DuckDB SQL reference implementation of the yield forecast, used for comparison in tests."""

from waferline.operators.duckdb_sql import WITH_STEPS, WITH_WAFER_YIELDS

FORECAST_TOOL_YIELD = f"""
WITH RECURSIVE {WITH_STEPS}, {WITH_WAFER_YIELDS},
series AS (
    SELECT equipment_id, dt, avg(wafer_yield) AS value,
        row_number() OVER (PARTITION BY equipment_id ORDER BY dt) AS day_no
    FROM (SELECT DISTINCT wafer_id, equipment_id, dt FROM steps) JOIN wafer_yields USING (wafer_id)
    GROUP BY equipment_id, dt
),
fits AS (
    SELECT equipment_id, day_no, dt, unnest(range(1, 10)) / 10 AS alpha, value AS level,
        0::DOUBLE AS squares
    FROM series WHERE day_no = 1
    UNION ALL
    SELECT series.equipment_id, series.day_no, series.dt, alpha, level + alpha * (value - level),
        squares + (value - level) ** 2
    FROM fits JOIN series
        ON series.equipment_id = fits.equipment_id AND series.day_no = fits.day_no + 1
),
finished AS (
    FROM fits WHERE day_no >= 3 QUALIFY day_no = max(day_no) OVER (PARTITION BY equipment_id)
),
best AS (FROM finished QUALIFY squares <= min(squares) OVER (PARTITION BY equipment_id) + 1e-9)
SELECT equipment_id, day_no AS day_count, dt AS last_dt, alpha,
    sqrt(squares / (day_no - 1)) AS rmse, level AS next_yield
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY equipment_id)
"""
