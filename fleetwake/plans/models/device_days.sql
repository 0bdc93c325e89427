-- The rows and the commonest usual vehicle type of each device and event date.
WITH votes AS (
    SELECT device_id, ({{event_time}})::DATE AS event_date, vehicle_type, count(*) AS n
    FROM stored_locations
    WHERE device_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, event_date, sum(n)::BIGINT AS n_rows,
       first(vehicle_type ORDER BY n DESC, vehicle_type)
           FILTER (vehicle_type IN ('car', 'truck', 'motorcycle', 'bicycle', 'bus')) AS label
FROM votes
GROUP BY ALL
