-- Each place where vehicles stood still, with its number of rows.
SELECT latitude, longitude, count(*) AS n_rows
FROM stored_locations
WHERE {{has_position}} AND isfinite(speed) AND speed >= 0 AND speed < 1
GROUP BY ALL
