-- Pairs of devices with fixes at most 30 seconds and 100 metres apart.
WITH fixes AS ({{device_fixes}}), pairs AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b,
           a.event_time AS time_a, b.event_time AS time_b,
           a.latitude::DOUBLE AS lat_a, a.longitude::DOUBLE AS lon_a,
           b.latitude::DOUBLE AS lat_b, b.longitude::DOUBLE AS lon_b
    FROM fixes AS a
    JOIN fixes AS b ON b.event_time BETWEEN a.event_time - INTERVAL 30 SECOND
                                        AND a.event_time + INTERVAL 30 SECOND
)
SELECT device_a, device_b, count(*) AS n_contacts,
       min(least(time_a, time_b)) AS first_time, max(greatest(time_a, time_b)) AS last_time
FROM pairs
WHERE CASE WHEN device_a < device_b THEN {{great_circle_metres}} <= 100 END
GROUP BY ALL
