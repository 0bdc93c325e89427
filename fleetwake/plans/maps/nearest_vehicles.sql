-- The three active devices nearest to each zone's centre at each whole hour.
WITH active AS (
    SELECT date_trunc('hour', event_time + INTERVAL 600 SECOND) AS as_of, device_id,
           event_time AS fix_time, latitude::DOUBLE AS lat_b, longitude::DOUBLE AS lon_b
    FROM ({{device_fixes}})
    WHERE as_of >= event_time
    QUALIFY row_number() OVER (PARTITION BY as_of, device_id ORDER BY event_time DESC) = 1
), centres AS (
    SELECT zone_id, (min(corner.latitude) + max(corner.latitude)) / 2 AS lat_a,
           (min(corner.longitude) + max(corner.longitude)) / 2 AS lon_a
    FROM (SELECT zone_id, unnest(ring) AS corner FROM geofences
          WHERE len(ring) - (ring[1] = ring[-1])::INT >= 3)
    GROUP BY zone_id
    HAVING bool_and(coalesce(isfinite(corner.latitude + corner.longitude), false))
), distances AS (SELECT *, {{great_circle_metres}} AS distance_m FROM centres, active)
SELECT zone_id, as_of,
       (row_number() OVER (PARTITION BY zone_id, as_of ORDER BY distance_m, device_id))::INT
           AS rank,
       device_id, fix_time, distance_m
FROM distances
QUALIFY rank <= 3
