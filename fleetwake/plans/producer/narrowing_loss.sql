-- The change in each number field's finite values when they are stored with 32 bits.
WITH cells AS (
    SELECT unnest(['latitude', 'longitude', 'elevation', 'speed', 'direction']) AS column_name,
           unnest([latitude, longitude, elevation, speed, direction]) AS raw
    FROM location_events
), narrowed AS (
    SELECT column_name, if(isfinite(raw), raw, NULL) AS exact,
           coalesce(try_cast(exact AS FLOAT), sign(exact) * 'inf'::FLOAT)::DOUBLE AS stored,
           abs(exact - stored) AS error,
           list_transform([exact, stored], lambda v: CASE column_name
               WHEN 'latitude' THEN abs(v) <= 90
               WHEN 'longitude' THEN abs(v) <= 180
               WHEN 'speed' THEN v >= 0
               WHEN 'direction' THEN v >= 0 AND v < 360
               ELSE true END) AS in_range
    FROM cells
)
SELECT column_name, count(exact) AS n_values, count(*) FILTER (error > 0) AS n_changed,
       max(error) AS max_error, avg(error) AS mean_error,
       count(*) FILTER (in_range = [true, false]) AS n_turned_invalid,
       count(*) FILTER (in_range = [false, true]) AS n_turned_valid
FROM unnest(['latitude', 'longitude', 'elevation', 'speed', 'direction']) AS names(column_name)
LEFT JOIN narrowed USING (column_name)
GROUP BY column_name
