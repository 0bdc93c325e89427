-- Each device's periods of activity, cut at gaps of more than half an hour.
WITH events AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS opens
    FROM ({{message_events}})
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_time) AS number
    FROM events
)
SELECT device_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n_events,
       max(speed) FILTER (isfinite(speed) AND speed >= 0) AS max_speed
FROM numbered
GROUP BY device_id, number
