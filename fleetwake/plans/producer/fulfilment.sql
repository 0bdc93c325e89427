-- What each request asked for and what its runs sent.
SELECT request_id, num_messages AS n_requested, count(DISTINCT run_id) AS n_runs,
       coalesce(sum(n_rows), 0)::BIGINT AS n_sent,
       (epoch_us(min(started_at)) - epoch_us(received_at)) / 1e6 AS wait_seconds,
       CASE WHEN n_requested IS NULL THEN 'rejected'
            WHEN n_runs = 0 THEN 'not_run'
            WHEN n_sent < n_requested THEN 'short'
            WHEN n_sent > n_requested THEN 'surplus'
            ELSE 'complete' END AS status
FROM produce_requests
JOIN ({{request_decisions}}) USING (request_id)
LEFT JOIN (SELECT DISTINCT * FROM producer_runs) USING (request_id)
GROUP BY request_id, num_messages, received_at
