-- The rows in each hour of the default forecast date, by event time.
SELECT range AS hour_start, count(event_time) AS actual_rows
FROM range(TIMESTAMP '2025-03-11', TIMESTAMP '2025-03-12', INTERVAL 1 HOUR)
LEFT JOIN (SELECT {{event_time}} AS event_time FROM stored_locations)
       ON date_trunc('hour', event_time) = range
GROUP BY range
