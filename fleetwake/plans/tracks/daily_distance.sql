-- The unbroken, plausible legs of each device and date.
SELECT device_id, event_time::DATE AS event_date, count(*) AS n_fixes,
       count(*) FILTER (counts) AS n_legs,
       coalesce(sum(metres) FILTER (counts), 0) AS distance_m,
       coalesce(sum(seconds) FILTER (counts), 0) AS tracked_seconds
FROM (SELECT *, seconds <= 600 AND kmh <= 300 AS counts FROM ({{device_legs}}))
GROUP BY ALL
