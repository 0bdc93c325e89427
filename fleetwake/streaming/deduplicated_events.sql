-- Each distinct event in the topic that has an id.
SELECT DISTINCT {{event_columns}} FROM ({{message_events}}) WHERE id IS NOT NULL
