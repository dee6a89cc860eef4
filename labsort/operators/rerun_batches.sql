-- Batches split more than once.
SELECT batch, count(*) AS attempts, count(*) FILTER (WHERE error_message IS NOT NULL) AS failed_attempts,
  count(*) FILTER (WHERE ended_at IS NULL) AS running_attempts,
  min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM split_attempts GROUP BY batch HAVING count(*) > 1
