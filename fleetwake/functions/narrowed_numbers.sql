-- The five number columns as they are stored.
latitude::FLOAT AS latitude, longitude::FLOAT AS longitude,
coalesce(try_cast(elevation AS FLOAT), sign(elevation) * 'inf'::FLOAT) AS elevation,
coalesce(try_cast(speed AS FLOAT), sign(speed) * 'inf'::FLOAT) AS speed,
direction::FLOAT AS direction
