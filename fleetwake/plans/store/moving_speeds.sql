-- All speeds of moving vehicles in ascending order, by type and hour of the day.
SELECT vehicle_type, hour({{event_time}}) AS hour_of_day, list(speed ORDER BY speed) AS speeds
FROM stored_locations
WHERE hour_of_day IS NOT NULL AND isfinite(speed) AND speed >= 1
GROUP BY ALL
