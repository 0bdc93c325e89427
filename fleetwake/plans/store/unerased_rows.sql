-- The stored rows whose id has not been deleted by the last message with that key.
WITH last_messages AS (
    SELECT key, value FROM topic_messages
    QUALIFY row_number() OVER (
        PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
)
SELECT * FROM stored_locations
WHERE NOT EXISTS (FROM last_messages WHERE key = encode(id) AND value IS NULL)
