-- How far each event id came on its way to the topic.
WITH events AS (
    SELECT id, count(*) AS n_rows, count(*) FILTER ({{event_is_valid}}) AS n_valid
    FROM location_events WHERE id IS NOT NULL GROUP BY id
), reports AS (SELECT DISTINCT * FROM delivery_reports
), counts AS (
    SELECT *,
           (SELECT count(*) FROM reports WHERE event_id = id AND error IS NULL) AS n_acks,
           (SELECT count(error) FROM reports WHERE event_id = id) AS n_failures,
           (SELECT count(value) FROM topic_messages WHERE key = encode(id)) AS n_messages
    FROM events
)
SELECT *, CASE WHEN n_messages > 0 THEN 'in_topic'
               WHEN n_acks > 0 THEN 'lost'
               WHEN n_failures > 0 THEN 'failed'
               WHEN n_valid = 0 THEN 'rejected'
               ELSE 'unsent' END AS state
FROM counts
