-- The last top-level member of each name in each readable payload.
SELECT partition, "offset", message_time, member.key AS name, member.type,
       member.value ->> '$' AS text,
       member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           OR member.value::VARCHAR IN ('"NaN"', '"Infinity"', '"-Infinity"') AS is_number
FROM ({{payload_objects}}), json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY partition, "offset", name ORDER BY member.id DESC) = 1
