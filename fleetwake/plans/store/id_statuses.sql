-- How often each id is in the topic, consumed and stored.
WITH sent AS (
    SELECT id, count(*) AS n, count(*) FILTER ("offset" < next_offset) AS n_below
    FROM ({{message_events}}) LEFT JOIN ({{committed_positions}}) USING (partition)
    GROUP BY id
), kept AS (SELECT id, count(*) AS n FROM stored_locations GROUP BY id)
SELECT id, coalesce(sent.n, 0) AS n_messages, coalesce(n_below, 0) AS n_consumed,
       coalesce(kept.n, 0) AS n_stored,
       CASE WHEN n_messages = 0 THEN 'store_only'
            WHEN n_stored < n_consumed THEN 'missing'
            WHEN n_stored > n_consumed THEN 'surplus'
            WHEN n_consumed < n_messages THEN 'pending'
            ELSE 'ok' END AS status
FROM sent FULL JOIN kept USING (id)
WHERE id IS NOT NULL
