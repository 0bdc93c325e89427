-- Whether the nine event columns keep all of the producer's rules.
coalesce(
    id IS NOT NULL AND "timestamp" IS NOT NULL AND elevation IS NOT NULL
    AND device_id IS NOT NULL AND vehicle_type IS NOT NULL
    AND {{has_position}}
    AND speed >= 0 AND NOT isnan(speed)
    AND direction >= 0 AND direction < 360 AND NOT isnan(direction),
    false)
