-- Each message that has an id, and whether that id is really stored.
SELECT partition, "offset", id,
       EXISTS (FROM stored_locations AS stored WHERE stored.id = sent.id) AS is_stored
FROM ({{message_events}}) AS sent
WHERE id IS NOT NULL
