-- The events per five seconds if each accepted request makes one every millisecond.
WITH times AS (
    SELECT received_at + to_milliseconds(unnest(range(num_messages))) AS time
    FROM ({{request_decisions}}) JOIN produce_requests USING (request_id)
    WHERE accepted
), events AS (
    SELECT time, replace(strftime(time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS text FROM times
)
SELECT time_bucket(INTERVAL 5 SECOND, time) AS slot_start, count(*) AS n_events, count(*) AS n_ids,
       count(DISTINCT time) AS n_times, arg_min(text, time) AS first_timestamp,
       arg_max(text, time) AS last_timestamp
FROM events
GROUP BY slot_start
