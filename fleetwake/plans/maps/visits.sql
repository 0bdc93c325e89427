-- Each run of a device's consecutive fixes inside one zone.
WITH runs AS (
    SELECT *, fix_no - row_number() OVER (PARTITION BY device_id, zone_id ORDER BY fix_no) AS run
    FROM ({{fixes_in_zones}})
)
SELECT device_id, zone_id, min(event_time) AS entry_time, max(event_time) AS last_inside_time,
       arg_max_null(next_time, event_time) AS exit_time, count(*) AS n_fixes,
       (epoch_us(coalesce(exit_time, last_inside_time)) - epoch_us(entry_time)) / 1e6
           AS dwell_seconds
FROM runs
GROUP BY device_id, zone_id, run
