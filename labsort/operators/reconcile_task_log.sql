-- Split attempts against logged tasks, restated in DuckDB.
-- uses: task_history
SELECT coalesce(a.task_id, h.task_id) AS task_id, coalesce(a.batch, h.batch) AS batch,
  a.task_id IS NOT NULL AS in_attempts, h.task_id IS NOT NULL AS in_log,
  CASE WHEN a.task_id IS NOT NULL THEN a.error_message IS NOT NULL END AS attempt_failed,
  h.status AS log_status,
  coalesce(a.task_id IS NOT NULL AND h.task_id IS NOT NULL
           AND (a.error_message IS NOT NULL) = (h.status = 'FAILED'), false) AS agrees
FROM split_attempts a FULL JOIN task_history h ON a.task_id = h.task_id
