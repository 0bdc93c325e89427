-- Each unbroken run of a device's consecutive fixes above the limit of one zone.
WITH fast AS (
    SELECT device_id, zone_id, event_time, usable_speed, speed_limit,
           fix_no = lag(fix_no) OVER in_order + 1
               AND event_time <= lag(event_time) OVER in_order + INTERVAL 600 SECOND AS continues
    FROM ({{fixes_in_zones}}) JOIN geofences USING (zone_id)
    WHERE usable_speed::DOUBLE > speed_limit AND NOT isnan(speed_limit)
    WINDOW in_order AS (PARTITION BY device_id, zone_id ORDER BY event_time)
), runs AS (
    SELECT *, sum(if(continues, 0, 1))
                  OVER (PARTITION BY device_id, zone_id ORDER BY event_time) AS run
    FROM fast
)
SELECT device_id, zone_id, min(event_time) AS start_time, max(event_time) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, count(*) AS n_fixes,
       max(usable_speed) AS top_speed, speed_limit
FROM runs
GROUP BY device_id, zone_id, speed_limit, run
