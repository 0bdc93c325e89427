-- Distinct events and devices per Web Mercator tile.
SELECT zoom,
       least(floor(2 ** zoom * (longitude::DOUBLE + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude::DOUBLE))) / pi()) / 2)::INT AS tile_y,
       count(*) AS n_events, count(DISTINCT device_id) AS n_devices
FROM (SELECT *, unnest([4, 8, 12, 16]) AS zoom FROM ({{distinct_events}}))
WHERE latitude::DOUBLE BETWEEN -85.05 AND 85.05 AND {{has_position}}
GROUP BY ALL
