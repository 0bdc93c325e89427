-- Messages, seconds and rate of each producer run, to two decimals in integer arithmetic.
WITH runs AS (
    SELECT run_id, count(*) AS n_workers, count(ended_at) = count(*) AS finished,
           coalesce(sum(n_rows), 0) AS n,
           epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS micros
    FROM (SELECT DISTINCT * FROM producer_runs)
    GROUP BY run_id
)
SELECT run_id, n_workers, finished, n::BIGINT AS n_messages,
       sign(micros) * ((abs(micros) + 5000) // 10000) / 100 AS seconds,
       if(micros > 0, ((n * 200000000 + micros) // (2 * micros)) / 100, NULL) AS messages_per_second
FROM runs
