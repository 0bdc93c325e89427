-- The name and number of rows of each file that a batch left.
SELECT batch_id, written_at,
       format('locations_{}_{}.parquet', strftime(written_at, '%Y%m%d_%H%M%S'), batch_id)
           AS file_name,
       count(*) AS n_rows
FROM stored_locations
GROUP BY batch_id, written_at
