-- Ids stored more than once, and the fields in which their rows differ.
SELECT id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT ({{event_columns}})) AS n_versions,
       concat_ws(',',
           if(count(DISTINCT ["timestamp"]) > 1, 'timestamp', NULL),
           if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
           if(count(DISTINCT [longitude]) > 1, 'longitude', NULL),
           if(count(DISTINCT [elevation]) > 1, 'elevation', NULL),
           if(count(DISTINCT [speed]) > 1, 'speed', NULL),
           if(count(DISTINCT [direction]) > 1, 'direction', NULL),
           if(count(DISTINCT [device_id]) > 1, 'device_id', NULL),
           if(count(DISTINCT [vehicle_type]) > 1, 'vehicle_type', NULL)) AS differing_fields,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM stored_locations
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
