-- What each batch planned and what it left in the table.
WITH planned AS (
    SELECT batch_id, sum(end_offset - start_offset)::BIGINT AS n_planned,
           count(committed_at) = count(*) AS committed
    FROM consumer_batches GROUP BY batch_id
)
SELECT batch_id, n_planned, committed, count(written_at) AS n_stored,
       count(DISTINCT written_at) AS n_files,
       CASE WHEN n_planned IS NULL THEN 'unplanned'
            WHEN NOT committed THEN 'uncommitted'
            WHEN n_files > 1 THEN 'doubled'
            WHEN n_stored = 0 THEN if(n_planned = 0, 'empty', 'lost')
            WHEN n_stored < n_planned THEN 'short'
            WHEN n_stored > n_planned THEN 'surplus'
            ELSE 'ok' END AS status
FROM (FROM planned FULL JOIN stored_locations USING (batch_id))
GROUP BY batch_id, n_planned, committed
