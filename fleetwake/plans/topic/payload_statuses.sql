-- Why each message does or does not give a full event.
WITH members AS (
    SELECT *, name IN ('latitude', 'longitude', 'elevation', 'speed', 'direction') AS wants_number,
           name IN ('id', 'timestamp', 'device_id', 'vehicle_type') AS wants_text
    FROM ({{payload_members}})
    WHERE type <> 'NULL'
), fields AS (
    SELECT partition, "offset", bool_or(wants_number AND NOT is_number) AS wrong_type,
           count(*) FILTER (wants_text OR (wants_number AND is_number)) AS n
    FROM members GROUP BY ALL
)
SELECT partition, "offset",
       CASE WHEN value IS NULL THEN 'no_value'
            WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            WHEN wrong_type THEN 'wrong_type'
            WHEN n = 9 THEN 'complete'
            ELSE 'incomplete' END AS status,
       coalesce(n, 0)::INT AS n_fields, octet_length(value) AS n_bytes,
       encode(text) = value AS valid_utf8
FROM ({{payload_objects}}) LEFT JOIN fields USING (partition, "offset")
