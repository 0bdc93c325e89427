-- The smallest position of each device and time, with the smallest usable speed reported there.
SELECT device_id, {{event_time}} AS event_time, latitude, longitude,
       if(isfinite(speed) AND speed >= 0, speed, NULL) AS usable_speed
FROM stored_locations
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
  AND {{has_position}}
QUALIFY row_number() OVER (
    PARTITION BY device_id, event_time ORDER BY latitude, longitude, usable_speed) = 1
