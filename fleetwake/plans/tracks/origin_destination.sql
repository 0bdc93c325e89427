-- Trips between pairs of grid cells.
SELECT floor(100 * start_latitude::DOUBLE)::INT AS from_lat_cell,
       floor(100 * start_longitude::DOUBLE)::INT AS from_lon_cell,
       floor(100 * end_latitude::DOUBLE)::INT AS to_lat_cell,
       floor(100 * end_longitude::DOUBLE)::INT AS to_lon_cell,
       count(*) AS n_trips, count(DISTINCT device_id) AS n_devices,
       median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS median_seconds
FROM ({{device_trips}})
GROUP BY ALL
