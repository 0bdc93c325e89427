-- The delay and route of each message.
SELECT partition, "offset", id, event_time,
       (epoch_us(message_time) - epoch_us(event_time)) / 1e6 AS delay_seconds,
       CASE WHEN delay_seconds BETWEEN -300 AND 600 THEN 'on_time'
            WHEN delay_seconds > 0 THEN 'late'
            WHEN delay_seconds < 0 THEN 'future'
            ELSE 'undated' END AS route
FROM ({{message_events}})
