-- Each acknowledgement, and whether its message is in the topic in time.
SELECT event_id, reported_at, ack.partition, ack."offset", m.key IS NOT NULL AS confirmed,
       (epoch_us(reported_at) - epoch_us(m."timestamp")) / 1e6 AS ack_seconds
FROM (SELECT DISTINCT * FROM delivery_reports WHERE error IS NULL) AS ack
LEFT JOIN topic_messages AS m
       ON m.partition = ack.partition AND m."offset" = ack."offset" AND m.key = encode(event_id)
      AND m."timestamp" BETWEEN reported_at - INTERVAL 600 SECOND AND reported_at
