-- Each distinct stored event, with its event time.
SELECT DISTINCT {{event_columns}}, {{event_time}} AS event_time FROM stored_locations
