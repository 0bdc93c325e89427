-- Each device's position at whole minutes.
WITH legs AS ({{device_legs}}), minutes AS (
    SELECT *, unnest(range(date_trunc('minute', from_time) + INTERVAL 1 MINUTE, event_time,
                           INTERVAL 1 MINUTE)) AS minute
    FROM legs WHERE seconds <= 600
), between_fixes AS (
    SELECT *, (epoch_us(minute) - epoch_us(from_time)) / 1e6 / seconds AS share,
           lon_b - lon_a AS turn,
           lon_a + share * (turn - if(abs(turn) > 180, 360.0 * sign(turn), 0)) AS unwrapped
    FROM minutes
)
SELECT device_id, minute, lat_a + share * (lat_b - lat_a) AS latitude,
       unwrapped - if(abs(unwrapped) > 180, 360.0 * sign(unwrapped), 0) AS longitude,
       true AS interpolated
FROM between_fixes
UNION ALL
SELECT device_id, event_time, lat_b, lon_b, false
FROM legs WHERE event_time = date_trunc('minute', event_time)
