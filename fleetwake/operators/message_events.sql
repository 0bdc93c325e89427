-- Each message with the nine fields of its event as they are stored, and its event time.
SELECT * REPLACE ({{narrowed_numbers}}), {{event_time}} AS event_time
FROM ({{exact_message_events}})
