-- Each event with the rules that it breaks.
SELECT *, {{event_is_valid}} AS is_valid,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'id:missing' END,
           CASE WHEN "timestamp" IS NULL THEN 'timestamp:missing' END,
           CASE WHEN latitude IS NULL THEN 'latitude:missing'
                WHEN abs(latitude) > 90 THEN 'latitude:range' END,
           CASE WHEN longitude IS NULL THEN 'longitude:missing'
                WHEN abs(longitude) > 180 THEN 'longitude:range' END,
           CASE WHEN elevation IS NULL THEN 'elevation:missing' END,
           CASE WHEN speed IS NULL THEN 'speed:missing'
                WHEN speed < 0 OR isnan(speed) THEN 'speed:range' END,
           CASE WHEN direction IS NULL THEN 'direction:missing'
                WHEN direction < 0 OR direction >= 360 THEN 'direction:range' END,
           CASE WHEN device_id IS NULL THEN 'device_id:missing' END,
           CASE WHEN vehicle_type IS NULL THEN 'vehicle_type:missing' END) AS violations
FROM location_events
