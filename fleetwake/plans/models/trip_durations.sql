-- Each trip with the time that it really took.
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS actual_seconds
FROM ({{device_trips}})
