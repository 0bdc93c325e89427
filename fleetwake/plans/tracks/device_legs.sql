-- Each fix with the leg that ends in it. "seconds" is null at a device's first fix.
SELECT *, (epoch_us(event_time) - epoch_us(from_time)) / 1e6 AS seconds,
       {{great_circle_metres}} AS metres, metres / seconds * 3.6 AS kmh
FROM (SELECT *, lag(event_time) OVER track AS from_time, lag(usable_speed) OVER track AS from_speed,
             lag(latitude::DOUBLE) OVER track AS lat_a, lag(longitude::DOUBLE) OVER track AS lon_a,
             latitude::DOUBLE AS lat_b, longitude::DOUBLE AS lon_b
      FROM ({{device_fixes}})
      WINDOW track AS (PARTITION BY device_id ORDER BY event_time))
