-- Exact percentiles of the delay from event to write, per hour written.
WITH delays AS (
    SELECT date_trunc('hour', written_at) AS hour_start,
           (epoch_us(written_at) - epoch_us({{event_time}})) / 1e6 AS delay
    FROM stored_locations
), hours AS (
    SELECT hour_start, count(*) AS n_rows, count(delay) AS n,
           count(*) FILTER (delay > 600) AS n_late, list(delay ORDER BY delay) AS sorted
    FROM delays GROUP BY hour_start
)
SELECT hour_start, n_rows, n_rows - n AS n_undated, n_late,
       sorted[ceil(0.50 * n)::BIGINT] AS p50_seconds,
       sorted[ceil(0.95 * n)::BIGINT] AS p95_seconds,
       sorted[ceil(0.99 * n)::BIGINT] AS p99_seconds
FROM hours
