-- The messages from each partition's committed position on.
SELECT partition, "offset", {{event_columns}}
FROM ({{message_events}}) LEFT JOIN ({{committed_positions}}) USING (partition)
WHERE next_offset IS NULL OR "offset" >= next_offset
