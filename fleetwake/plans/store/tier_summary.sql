-- The tier, rows, files and ids of each date written.
SELECT written_date,
       if(max(written_date) OVER () - written_date < 7, 'live', 'archive') AS tier,
       count(*) AS n_rows, count(DISTINCT (batch_id, written_at)) AS n_files,
       count(DISTINCT id) AS n_ids
FROM (SELECT *, written_at::DATE AS written_date FROM stored_locations)
GROUP BY written_date
