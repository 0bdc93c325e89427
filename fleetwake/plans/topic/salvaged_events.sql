-- Incomplete messages that give a full event once wrapping, letter case and quotes are forgiven.
WITH incomplete AS (
    SELECT partition, "offset", object, if(json_valid(text), text, NULL)::JSON AS document
    FROM ({{payload_objects}}) JOIN ({{payload_statuses}}) USING (partition, "offset")
    WHERE n_fields < 9
), unwrapped AS (
    SELECT partition, "offset",
           CASE WHEN json_type(document) = 'VARCHAR' THEN document ->> '$'
                WHEN json_array_length(document) = 1 THEN (document -> 0)::VARCHAR
                ELSE object END AS inner_text
    FROM incomplete
), members AS (
    SELECT partition, "offset", lower(member.key) AS name, member.value ->> '$' AS text,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity'),
              try_cast(text AS FLOAT), NULL) AS number
    FROM unwrapped, json_each(if(json_valid(inner_text), inner_text, NULL)) AS member
    QUALIFY row_number() OVER (
        PARTITION BY partition, "offset", name ORDER BY member.key = name DESC, member.id DESC) = 1
), events AS (
    SELECT partition, "offset",
           any_value(text) FILTER (name = 'id') AS id,
           any_value(text) FILTER (name = 'timestamp') AS "timestamp",
           any_value(number) FILTER (name = 'latitude') AS latitude,
           any_value(number) FILTER (name = 'longitude') AS longitude,
           any_value(number) FILTER (name = 'elevation') AS elevation,
           any_value(number) FILTER (name = 'speed') AS speed,
           any_value(number) FILTER (name = 'direction') AS direction,
           any_value(text) FILTER (name = 'device_id') AS device_id,
           any_value(text) FILTER (name = 'vehicle_type') AS vehicle_type
    FROM members GROUP BY ALL
)
SELECT * FROM events WHERE COLUMNS(*) IS NOT NULL
