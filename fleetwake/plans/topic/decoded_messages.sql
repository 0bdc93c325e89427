-- Each message's address and event.
SELECT partition, "offset", {{event_columns}} FROM ({{message_events}})
