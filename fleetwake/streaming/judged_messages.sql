-- Each message as a valid event or as a dead letter with its reason.
WITH judged AS (
    SELECT *, CASE
        WHEN coalesce(id, "timestamp", device_id, vehicle_type) IS NULL
             AND coalesce(latitude, longitude, elevation, speed, direction) IS NULL
            THEN 'unreadable'
        WHEN id IS NULL THEN 'id'
        WHEN "timestamp" IS NULL THEN 'timestamp'
        WHEN (abs(latitude) <= 90) IS NOT TRUE THEN 'latitude'
        WHEN (abs(longitude) <= 180) IS NOT TRUE THEN 'longitude'
        WHEN elevation IS NULL THEN 'elevation'
        WHEN (speed >= 0 AND NOT isnan(speed)) IS NOT TRUE THEN 'speed'
        WHEN (direction >= 0 AND direction < 360) IS NOT TRUE THEN 'direction'
        WHEN device_id IS NULL THEN 'device_id'
        WHEN vehicle_type IS NULL THEN 'vehicle_type' END AS reason
    FROM ({{exact_message_events}})
)
SELECT partition, "offset", 'table' AS destination, reason, id, "timestamp", {{narrowed_numbers}},
       device_id, vehicle_type
FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT partition, "offset", 'dead_letter' AS destination, reason
FROM judged WHERE reason IS NOT NULL
