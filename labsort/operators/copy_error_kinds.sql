-- Copy errors per kind, restated in DuckDB.
WITH latest AS (
  SELECT batch, task_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY started_at DESC, task_id DESC) AS rn
    FROM split_attempts) WHERE rn = 1
),
errors AS (
  SELECT DISTINCT ON (task_id, sample) * FROM copy_errors
)
SELECT CASE WHEN contains(e.error, ': ') THEN split_part(e.error, ': ', 1) ELSE e.error END AS kind,
  count(*) AS errors, count(DISTINCT e.batch) AS batches, count(DISTINCT (e.batch, e.sample)) AS samples,
  count(l.task_id) AS in_latest_attempts
FROM errors e LEFT JOIN latest l ON l.batch = e.batch AND l.task_id = e.task_id
GROUP BY 1
