-- The valid events, as a reader of the topic finds them.
SELECT 'locations' AS topic, id AS message_key,
       'id,timestamp,latitude,longitude,elevation,speed,direction,device_id,vehicle_type'
           AS field_names,
       *
FROM location_events
WHERE {{event_is_valid}}
