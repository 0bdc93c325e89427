-- The nine event columns.
id, "timestamp", latitude, longitude, elevation, speed, direction, device_id, vehicle_type
