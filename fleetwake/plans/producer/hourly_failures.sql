-- Failed deliveries by hour and error.
WITH reports AS (
    SELECT *, date_trunc('hour', reported_at) AS hour_start,
           count(*) OVER (PARTITION BY date_trunc('hour', reported_at)) AS n_reports,
           bool_or(error IS NULL) OVER (PARTITION BY event_id) AS delivered
    FROM (SELECT DISTINCT * FROM delivery_reports)
)
SELECT hour_start, error, count(*) AS n_failures, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (NOT delivered) AS n_never_delivered,
       count(*) / max(n_reports) AS failure_share
FROM reports
WHERE error IS NOT NULL
GROUP BY ALL
