-- Tasks, samples and mean duration per start day and status, restated in DuckDB.
-- uses: task_history
SELECT CAST(start_time AS DATE) AS day, status, count(*) AS tasks,
  CAST(sum(coalesce(sample_total, 0)) AS BIGINT) AS samples,
  avg(date_diff('microsecond', start_time, end_time) / 1000.0) AS mean_duration_ms
FROM task_history WHERE start_time IS NOT NULL
GROUP BY CAST(start_time AS DATE), status
