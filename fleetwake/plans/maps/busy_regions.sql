-- Each busy cell with the smallest cell and the size of its region.
WITH RECURSIVE busy AS (
    SELECT [floor(100 * latitude::DOUBLE)::INT,
            floor(100 * if(longitude = 180, -180, longitude)::DOUBLE)::INT] AS cell,
           count(DISTINCT device_id) AS n_devices
    FROM stored_locations
    WHERE {{has_position}}
    GROUP BY ALL
    HAVING n_devices >= 3
), touching AS (
    SELECT a.cell, b.cell AS other
    FROM busy AS a JOIN busy AS b ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1
    WHERE abs(a.cell[2] - b.cell[2]) IN (0, 1, 35999)
), linked(cell, other) AS (
    SELECT cell, cell FROM busy
    UNION
    SELECT linked.cell, touching.other FROM linked JOIN touching ON touching.cell = linked.other
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, n_devices,
       min(other)[1] AS region_lat_cell, min(other)[2] AS region_lon_cell, count(*) AS region_cells
FROM busy JOIN linked USING (cell)
GROUP BY cell, n_devices
