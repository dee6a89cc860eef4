-- The ten latest tasks by start time, restated in DuckDB.
-- uses: task_history
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, task_id) AS INTEGER) AS rank,
         task_id, batch, status, start_time, end_time
  FROM task_history
) WHERE rank <= 10
