-- Each message with its value as text and, if there is one, as a standard JSON object.
-- This covers wholly single-quoted objects, and trailing text that has no closing brace.
WITH texts AS (
    SELECT * RENAME ("timestamp" AS message_time),
           coalesce(try(decode(value)), array_to_string(list_transform(
               regexp_extract_all(
                   hex(value),
                   '(?:[0-7].)+|[CD].[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'),
               lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS text
    FROM topic_messages
), candidates AS (
    SELECT *, regexp_extract(if(text LIKE '{''%', replace(text, '''', '"'), text),
                             '(?s)^\s*\{.*\}') AS candidate
    FROM texts
)
SELECT * EXCLUDE (candidate), if(json_valid(candidate), candidate, NULL) AS object FROM candidates
