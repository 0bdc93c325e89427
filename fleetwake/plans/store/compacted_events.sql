-- Each distinct, non-empty stored event with the rows that it stands for.
SELECT {{event_columns}}, count(*) AS n_copies, min(written_at) AS first_written_at,
       ({{event_time}})::DATE AS event_date
FROM stored_locations
WHERE coalesce(id, "timestamp", device_id, vehicle_type) IS NOT NULL
   OR coalesce(latitude, longitude, elevation, speed, direction) IS NOT NULL
GROUP BY {{event_columns}}
