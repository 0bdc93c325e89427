-- Distinct events, devices and speeding per zone and date.
WITH events AS (
    SELECT * FROM ({{distinct_events}})
    WHERE event_time IS NOT NULL AND {{has_position}}
), places AS (SELECT DISTINCT latitude, longitude FROM events)
SELECT zone_id, event_time::DATE AS event_date, count(*) AS n_events,
       count(DISTINCT device_id) AS n_devices,
       count(*) FILTER (isfinite(speed) AND speed > speed_limit) AS n_speeding
FROM events
JOIN ({{zones_of_places}}) USING (latitude, longitude)
JOIN geofences USING (zone_id)
GROUP BY ALL
