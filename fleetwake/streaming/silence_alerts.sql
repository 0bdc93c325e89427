-- Each time a device was heard and then not for more than an hour.
SELECT device_id, message_time AS last_heard,
       lead(message_time) OVER (PARTITION BY device_id ORDER BY message_time) AS heard_again
FROM (SELECT DISTINCT device_id, message_time FROM ({{message_events}}) WHERE device_id IS NOT NULL)
QUALIFY coalesce(heard_again, (SELECT max("timestamp") FROM topic_messages))
        > last_heard + INTERVAL 1 HOUR
