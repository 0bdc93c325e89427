-- Each trip with its first and last fix.
SELECT device_id, trip_no, count(*) AS n_fixes,
       min(event_time) AS start_time, max(event_time) AS end_time,
       arg_min(latitude, event_time) AS start_latitude,
       arg_min(longitude, event_time) AS start_longitude,
       arg_max(latitude, event_time) AS end_latitude,
       arg_max(longitude, event_time) AS end_longitude
FROM ({{trip_fixes}})
GROUP BY ALL
