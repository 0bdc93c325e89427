-- The offsets missing between neighbouring messages.
SELECT partition, lag("offset") OVER by_offset + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - first_missing AS n_missing,
       lag("timestamp") OVER by_offset AS time_before, "timestamp" AS time_after
FROM topic_messages
WINDOW by_offset AS (PARTITION BY partition ORDER BY "offset")
QUALIFY n_missing > 0
