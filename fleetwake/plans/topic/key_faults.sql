-- Messages whose key is missing, is not the id, or occurs in several partitions.
WITH events AS ({{message_events}})
SELECT partition, "offset", 'no_key' AS fault, id FROM events WHERE key IS NULL
UNION ALL
SELECT partition, "offset", 'wrong_key', id FROM events WHERE key <> encode(id)
UNION ALL
SELECT partition, "offset", 'split_key', id FROM events
WHERE key IN (SELECT key FROM topic_messages GROUP BY key HAVING count(DISTINCT partition) > 1)
