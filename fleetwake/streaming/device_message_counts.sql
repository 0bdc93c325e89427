-- The exact number of messages of each device.
SELECT device_id, count(*) AS n_messages
FROM ({{message_events}})
WHERE device_id IS NOT NULL
GROUP BY device_id
