-- The messages waiting in each partition at the end of each hour.
WITH hours AS (
    SELECT DISTINCT partition, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS as_of
    FROM topic_messages
), positions AS (
    SELECT *, (SELECT max(end_offset) FROM consumer_batches AS b
               WHERE b.partition = hours.partition AND committed_at < as_of) AS committed_offset
    FROM hours
)
SELECT p.partition, as_of, committed_offset, count(m."offset") AS n_waiting,
       coalesce((epoch_us(as_of) - epoch_us(min(m."timestamp"))) / 1e6, 0) AS lag_seconds
FROM positions AS p
LEFT JOIN topic_messages AS m
       ON m.partition = p.partition AND m."timestamp" < as_of
      AND (committed_offset IS NULL OR m."offset" >= committed_offset)
GROUP BY p.partition, as_of, committed_offset
