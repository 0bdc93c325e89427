-- The first offset of each partition that the consumer has not committed.
SELECT partition, max(end_offset) AS next_offset
FROM consumer_batches
WHERE committed_at IS NOT NULL
GROUP BY partition
