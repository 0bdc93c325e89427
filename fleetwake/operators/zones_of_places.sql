-- The zones that contain each row of "places", which has distinct latitude and longitude.
WITH rings AS (
    SELECT zone_id, ring FROM geofences
    WHERE len(ring) - (ring[1] = ring[-1])::INT >= 3
      AND list_bool_and(list_transform(
          ring, lambda corner: coalesce(isfinite(corner.latitude + corner.longitude), false)))
), edges AS (
    SELECT zone_id, a.latitude AS y1, a.longitude AS x1, b.latitude AS y2, b.longitude AS x2
    FROM (SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
)
SELECT latitude, longitude, zone_id
FROM (SELECT *, latitude::DOUBLE AS y, longitude::DOUBLE AS x FROM places)
JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
    OR bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
               AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
