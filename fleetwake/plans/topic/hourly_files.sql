-- The file that holds each hour of messages.
SELECT epoch(hour_start)::BIGINT // 3600 AS batch_id,
       format('locations_{}_{}.parquet', strftime(hour_start, '%Y%m%d_%H%M%S'), batch_id)
           AS file_name,
       count(*) AS n_rows, count(*) FILTER (n_fields = 0) AS n_null_rows,
       count(DISTINCT id) AS n_ids
FROM (SELECT *, date_trunc('hour', message_time) AS hour_start FROM ({{message_events}}))
JOIN ({{payload_statuses}}) USING (partition, "offset")
GROUP BY hour_start
