-- Whether each produce request is accepted, and for how many messages.
WITH bodies AS (
    SELECT request_id, if(json_valid(body), body, NULL)::JSON AS body FROM produce_requests
), counts AS (
    SELECT request_id, arg_max(member.type, member.id) AS type,
           arg_max(member.value, member.id) ->> '$' AS text
    FROM bodies, json_each(body) AS member
    WHERE json_type(body) = 'OBJECT' AND member.key = 'num_messages'
    GROUP BY request_id
), asked AS (
    SELECT request_id,
           coalesce(json(body)::VARCHAR IN ('null', '[]', '""', '0', '0.0', 'false')
                    OR (json_type(body) = 'OBJECT' AND type IS NULL), false) AS used_default,
           CASE WHEN used_default THEN 10
                WHEN type = 'BOOLEAN' AND text = 'true' THEN 1
                ELSE try_cast(regexp_extract(text, '^\s*\+?(\d+)(\.0+)?\s*$', 1) AS BIGINT)
           END AS n
    FROM bodies LEFT JOIN counts USING (request_id)
)
SELECT request_id, coalesce(n > 0, false) AS accepted, if(n > 0, n, NULL) AS num_messages,
       used_default
FROM asked
