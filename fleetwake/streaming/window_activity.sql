-- Counts and speeds in ten-minute windows that start every five minutes.
WITH events AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot
    FROM ({{message_events}})
    WHERE event_time IS NOT NULL
)
SELECT window_start, vehicle_type, count(*) AS n_events,
       avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed,
       max(speed) FILTER (isfinite(speed) AND speed >= 0) AS max_speed
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM events)
GROUP BY ALL
