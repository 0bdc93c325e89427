-- The least time from any busiest cell to each cell, over the median durations of moves.
WITH RECURSIVE entries AS (
    SELECT device_id, trip_no, epoch_us(event_time) AS micros,
           [floor(100 * latitude::DOUBLE)::INT, floor(100 * longitude::DOUBLE)::INT] AS cell
    FROM ({{trip_fixes}})
    QUALIFY cell IS DISTINCT FROM
            lag(cell) OVER (PARTITION BY device_id, trip_no ORDER BY event_time)
), moves AS (
    SELECT cell AS source, lead(cell) OVER trip AS target, lead(micros) OVER trip - micros AS taken
    FROM entries
    WINDOW trip AS (PARTITION BY device_id, trip_no ORDER BY micros)
    QUALIFY abs(source[1] - target[1]) <= 1 AND abs(source[2] - target[2]) <= 1
), edges AS (
    SELECT source, target, list(taken ORDER BY taken)[(count(*) + 1) // 2] AS cost
    FROM moves GROUP BY source, target
), centres AS (
    SELECT source FROM moves GROUP BY source
    QUALIFY row_number() OVER (PARTITION BY floor(source[1] / 100), floor(source[2] / 100)
                               ORDER BY count(*) DESC, source) = 1
), best(cell, micros) USING KEY (cell) AS (
    SELECT source, 0::BIGINT FROM centres
    UNION ALL
    SELECT target, min(best.micros + cost)
    FROM best
    JOIN edges ON source = best.cell
    LEFT JOIN recurring.best AS known ON known.cell = target
    WHERE known.micros IS NULL OR best.micros + cost < known.micros
    GROUP BY target
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, micros / 1e6 AS travel_seconds FROM best
