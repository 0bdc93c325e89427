-- Events, devices and speeds by type, date and hour, with subtotals.
SELECT CASE grouping(vehicle_type, event_date, event_hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'type' ELSE 'all' END AS level,
       vehicle_type, event_date, event_hour, count(*) AS n_events,
       count(DISTINCT device_id) AS n_devices,
       avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed,
       max(speed) FILTER (isfinite(speed) AND speed >= 0) AS max_speed
FROM (SELECT *, event_time::DATE AS event_date, hour(event_time)::INT AS event_hour
      FROM ({{distinct_events}})
      WHERE event_time IS NOT NULL)
GROUP BY ROLLUP (vehicle_type, event_date, event_hour)
HAVING count(*) > 0
