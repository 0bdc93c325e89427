-- The valid events, as they are stored after passing through the topic.
SELECT * REPLACE ({{narrowed_numbers}}) FROM (FROM location_events WHERE {{event_is_valid}})
