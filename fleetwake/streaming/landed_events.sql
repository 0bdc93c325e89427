-- One row of event fields per message.
SELECT {{event_columns}} FROM ({{message_events}})
