-- One row per task from its events, restated in DuckDB.
-- uses: ingest_task_log
WITH ev AS (
  SELECT *, row_number() OVER (ORDER BY logged_at, log_file, line_no) AS seq FROM ingest_task_log
),
k AS (
  SELECT task_id, max(seq) AS last_seq,
    max(seq) FILTER (WHERE event = 'START') AS start_seq,
    max(seq) FILTER (WHERE event = 'COMPLETE') AS done_seq,
    max(seq) FILTER (WHERE event IN ('COMPLETE', 'FAILED')) AS end_seq,
    max(seq) FILTER (WHERE event = 'FAILED') AS fail_seq,
    count(*) AS events
  FROM ev GROUP BY task_id
)
SELECT k.task_id, l.batch, coalesce(s.start_time, d.start_time) AS start_time, e.end_time,
  CASE l.event WHEN 'START' THEN 'RUNNING' WHEN 'COMPLETE' THEN l.status ELSE 'FAILED' END AS status,
  d.duration_ms, d.sample_total, d.sample_normal, d.sample_empty, d.sample_failed, d.output_path,
  f.error_message, k.events
FROM k JOIN ev l ON l.seq = k.last_seq
  LEFT JOIN ev s ON s.seq = k.start_seq
  LEFT JOIN ev d ON d.seq = k.done_seq
  LEFT JOIN ev e ON e.seq = k.end_seq
  LEFT JOIN ev f ON f.seq = k.fail_seq
