-- A profile of each event field per date written.
SELECT written_at::DATE AS written_date, column_name, count(*) AS n_rows,
       count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
       count(*) FILTER (NOT isfinite(v)) AS n_unusable,
       (min(v) FILTER (isfinite(v)))::DOUBLE AS min_value,
       (max(v) FILTER (isfinite(v)))::DOUBLE AS max_value, NULL::INT AS max_length
FROM stored_locations
UNPIVOT INCLUDE NULLS (v FOR column_name IN (latitude, longitude, elevation, speed, direction))
GROUP BY 1, 2
UNION ALL
SELECT written_at::DATE, column_name, count(*), count(*) - count(v), count(DISTINCT v),
       count(*) FILTER (v = ''), NULL, NULL, max(length(v))::INT
FROM stored_locations
UNPIVOT INCLUDE NULLS (v FOR column_name IN (id, "timestamp", device_id, vehicle_type))
GROUP BY 1, 2
