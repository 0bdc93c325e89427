-- The fixes of all trips, with the number of their trip.
WITH stretches AS (
    SELECT *, sum(if(seconds > 600, 1, 0))
                  OVER (PARTITION BY device_id ORDER BY event_time) AS stretch
    FROM ({{device_legs}})
)
SELECT device_id, dense_rank() OVER (PARTITION BY device_id ORDER BY stretch) AS trip_no,
       event_time, latitude, longitude
FROM (FROM stretches QUALIFY count(*) OVER (PARTITION BY device_id, stretch) > 1)
