-- Fixes, devices and mean speed of the finest groups that have at least five devices.
WITH fixes AS (
    SELECT device_id, usable_speed, date_trunc('hour', event_time) AS hour,
           event_time::DATE::TIMESTAMP AS day, latitude::DOUBLE AS y,
           if(longitude = 180, -180, longitude)::DOUBLE AS x,
           [floor(100 * y), floor(100 * x)]::INT[] AS fine,
           [floor(10 * y), floor(10 * x)]::INT[] AS coarse
    FROM ({{device_fixes}})
), hourly AS (
    SELECT *, count(DISTINCT device_id) OVER (PARTITION BY hour, fine) >= 5 AS is_hourly FROM fixes
), daily AS (
    SELECT *, count(DISTINCT device_id) OVER (PARTITION BY day, fine) >= 5 AS is_daily
    FROM hourly WHERE NOT is_hourly
), placed AS (
    SELECT 'hourly' AS level, hour AS period_start, fine AS cell, device_id, usable_speed
    FROM hourly WHERE is_hourly
    UNION ALL SELECT 'daily', day, fine, device_id, usable_speed FROM daily WHERE is_daily
    UNION ALL SELECT 'wide', day, coarse, device_id, usable_speed FROM daily WHERE NOT is_daily
)
SELECT level, period_start, cell[1] AS lat_cell, cell[2] AS lon_cell, count(*) AS n_fixes,
       count(DISTINCT device_id) AS n_devices, avg(usable_speed::DOUBLE) AS mean_speed
FROM placed
GROUP BY ALL
HAVING n_devices >= 5
