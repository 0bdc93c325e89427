-- Each message with the nine fields of its event, numbers at double precision.
WITH fields AS (
    SELECT partition, "offset",
           any_value(text) FILTER (name = 'id') AS id,
           any_value(text) FILTER (name = 'timestamp') AS "timestamp",
           (any_value(text) FILTER (name = 'latitude' AND is_number))::DOUBLE AS latitude,
           (any_value(text) FILTER (name = 'longitude' AND is_number))::DOUBLE AS longitude,
           (any_value(text) FILTER (name = 'elevation' AND is_number))::DOUBLE AS elevation,
           (any_value(text) FILTER (name = 'speed' AND is_number))::DOUBLE AS speed,
           (any_value(text) FILTER (name = 'direction' AND is_number))::DOUBLE AS direction,
           any_value(text) FILTER (name = 'device_id') AS device_id,
           any_value(text) FILTER (name = 'vehicle_type') AS vehicle_type
    FROM ({{payload_members}})
    GROUP BY ALL
)
SELECT *
FROM (SELECT * RENAME ("timestamp" AS message_time) FROM topic_messages)
LEFT JOIN fields USING (partition, "offset")
