-- How far each device's events arrive out of order.
WITH arrivals AS (
    SELECT device_id,
           epoch_us(max(event_time) OVER (
               PARTITION BY device_id ORDER BY message_time, partition, "offset"
           )) - epoch_us(event_time) AS behind
    FROM ({{message_events}})
    WHERE device_id IS NOT NULL AND event_time <= message_time + INTERVAL 5 MINUTE
)
SELECT device_id, count(*) AS n_events, count(*) FILTER (behind > 0) AS n_behind,
       max(behind) / 1e6 AS max_behind_seconds
FROM arrivals
GROUP BY device_id
