-- Volume and bursts per partition and hour.
WITH sized AS (
    SELECT partition, date_trunc('hour', "timestamp") AS hour_start,
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS size,
           count(*) OVER (PARTITION BY partition, time_bucket(INTERVAL 5 SECOND, "timestamp"))
               AS n_in_slot,
           count(*) OVER (PARTITION BY date_trunc('hour', "timestamp")) AS n_in_hour
    FROM topic_messages
)
SELECT partition, hour_start, count(*) AS n_messages, sum(size)::BIGINT AS n_bytes,
       max(size) AS max_bytes, max(n_in_slot) AS peak_5s, count(*) / max(n_in_hour) AS hour_share
FROM sized
GROUP BY ALL
