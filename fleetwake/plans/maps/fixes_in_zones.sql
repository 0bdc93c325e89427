-- Each fix once per zone that contains it, with its number and the time of the device's next fix.
WITH fixes AS (
    SELECT *, row_number() OVER in_order AS fix_no, lead(event_time) OVER in_order AS next_time
    FROM ({{device_fixes}})
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
), places AS (SELECT DISTINCT latitude, longitude FROM fixes)
SELECT * FROM fixes JOIN ({{zones_of_places}}) USING (latitude, longitude)
