-- Runs of five-minute slots in which a quarter of deliveries failed, with three failures or more.
WITH slots AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, reported_at) AS slot, count(*) AS n,
           count(error) AS failed
    FROM (SELECT DISTINCT * FROM delivery_reports)
    GROUP BY slot
    HAVING 4 * failed >= n
), runs AS (
    SELECT *, slot - row_number() OVER (ORDER BY slot) * INTERVAL 5 MINUTE AS run FROM slots
)
SELECT min(slot) AS start_time, max(slot) + INTERVAL 5 MINUTE AS end_time,
       sum(n)::BIGINT AS n_reports, sum(failed)::BIGINT AS n_failures
FROM runs
GROUP BY run
HAVING n_failures >= 3
