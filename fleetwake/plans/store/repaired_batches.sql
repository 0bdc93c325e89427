-- The first copy of each stored batch, and the retained messages of lost ones.
WITH lost AS (
    SELECT * FROM consumer_batches ANTI JOIN stored_locations USING (batch_id)
    QUALIFY bool_and(committed_at IS NOT NULL) OVER (PARTITION BY batch_id)
)
SELECT batch_id, 'stored' AS origin, {{event_columns}}
FROM stored_locations
QUALIFY written_at = min(written_at) OVER (PARTITION BY batch_id)
UNION ALL
SELECT batch_id, 'restored', {{event_columns}}
FROM lost JOIN ({{message_events}}) USING (partition)
WHERE "offset" >= start_offset AND "offset" < end_offset
