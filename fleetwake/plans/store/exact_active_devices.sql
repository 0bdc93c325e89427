-- The exact number of devices on each date written, in the week up to it, and up to it in all.
WITH days AS (SELECT DISTINCT written_at::DATE AS written_date FROM stored_locations)
SELECT written_date, count(*) FILTER (age = 0) AS n_rows,
       count(DISTINCT device_id) FILTER (age = 0) AS day_devices,
       count(DISTINCT device_id) FILTER (age < 7) AS week_devices,
       count(DISTINCT device_id) AS total_devices
FROM (SELECT *, written_date - written_at::DATE AS age
      FROM days JOIN stored_locations ON written_at::DATE <= written_date)
GROUP BY written_date
ORDER BY written_date
