-- The last message of each partition and key, unless it deletes the key.
SELECT partition, "offset", count(*) OVER of_key AS n_versions, {{event_columns}}
FROM ({{message_events}})
WHERE key IS NOT NULL
WINDOW of_key AS (PARTITION BY partition, key)
QUALIFY "offset" = max("offset") OVER of_key AND value IS NOT NULL
