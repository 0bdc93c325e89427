-- The newest credible position of each device.
SELECT device_id, event_time, id, latitude, longitude, speed, direction, vehicle_type
FROM ({{message_events}})
WHERE device_id IS NOT NULL AND event_time <= message_time + INTERVAL 5 MINUTE
  AND {{has_position}}
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_time DESC, message_time DESC, partition DESC, "offset" DESC) = 1
