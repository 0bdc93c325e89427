-- The names and types of top-level payload fields, per day.
SELECT message_time::DATE AS message_date, name AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN is_number THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_messages, min(message_time) AS first_seen,
       name IN ('id', 'timestamp', 'latitude', 'longitude', 'elevation', 'speed', 'direction',
                'device_id', 'vehicle_type') AS in_schema
FROM ({{payload_members}})
GROUP BY ALL
