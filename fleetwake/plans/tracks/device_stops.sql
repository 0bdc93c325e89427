-- Unbroken runs of still fixes that last at least three minutes.
WITH runs AS (
    SELECT *, sum(if(usable_speed < 1 AND from_speed < 1 AND seconds <= 600, 0, 1))
                  OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM ({{device_legs}})
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS n_fixes,
       arg_min(latitude, event_time) AS latitude, arg_min(longitude, event_time) AS longitude
FROM runs
GROUP BY device_id, run
HAVING end_time >= start_time + INTERVAL 180 SECOND
