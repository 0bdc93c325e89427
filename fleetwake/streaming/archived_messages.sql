-- Each message's key and the digest of its value.
SELECT topic, partition, "offset", "timestamp" AS message_time, "timestamp"::DATE AS message_date,
       lower(hex(key)) AS key_hex, octet_length(value) AS value_bytes, md5(value) AS value_md5
FROM topic_messages
