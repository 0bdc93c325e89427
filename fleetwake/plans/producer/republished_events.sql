-- The distinct valid events of ids that failed and were never delivered.
WITH owed AS (
    SELECT event_id AS id, count(*) AS n_failures,
           first(error ORDER BY reported_at DESC, error) AS last_error
    FROM (SELECT DISTINCT * FROM delivery_reports)
    GROUP BY event_id
    HAVING count(error) = count(*)
)
SELECT DISTINCT id AS message_key, *
FROM location_events JOIN owed USING (id)
WHERE {{event_is_valid}}
