-- How far each device's clock is ahead of the message time, per day.
WITH leads AS (
    SELECT device_id, message_time::DATE AS message_date,
           (epoch_us(event_time) - epoch_us(message_time)) / 1e6 AS ahead
    FROM ({{message_events}})
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT device_id, message_date, count(*) AS n_events,
       list(ahead ORDER BY ahead)[ceil(0.75 * count(*))::BIGINT] AS offset_seconds,
       CASE WHEN offset_seconds > 300 THEN 'ahead'
            WHEN offset_seconds < -600 THEN 'behind'
            ELSE 'ok' END AS status
FROM leads
GROUP BY device_id, message_date
