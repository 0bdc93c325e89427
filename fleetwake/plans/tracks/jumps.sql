-- The legs that no vehicle could have driven.
SELECT device_id, from_time, event_time AS to_time, metres AS distance_m, kmh AS implied_kmh
FROM ({{device_legs}})
WHERE metres > 500 AND kmh > 300
