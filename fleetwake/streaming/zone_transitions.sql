-- Each fix at which a device enters or leaves a zone.
WITH fixes AS (
    SELECT device_id, event_time, latitude, longitude
    FROM ({{message_events}})
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
      AND {{has_position}}
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY latitude, longitude) = 1
), places AS (SELECT DISTINCT latitude, longitude FROM fixes
), inside AS (
    SELECT *
    FROM (SELECT *, lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS next_time
          FROM fixes)
    JOIN ({{zones_of_places}}) USING (latitude, longitude)
), is_inside AS (SELECT device_id, zone_id, event_time FROM inside
), was_inside AS (SELECT device_id, zone_id, next_time FROM inside WHERE next_time IS NOT NULL)
SELECT *, 'enter' AS transition FROM (FROM is_inside EXCEPT FROM was_inside)
UNION ALL
SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM is_inside)
