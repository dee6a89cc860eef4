-- NORMAL or EMPTY per sample, restated in DuckDB.
-- uses: locate_samples, route_files
WITH latest AS (
  SELECT batch, task_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY started_at DESC, task_id DESC) AS rn
    FROM split_attempts) WHERE rn = 1
),
errors AS (
  SELECT c.batch, c.sample, min(c.error) AS error
  FROM copy_errors c JOIN latest l ON c.batch = l.batch AND c.task_id = l.task_id
  GROUP BY c.batch, c.sample
),
counts AS (SELECT batch, sample, count(*) AS routed FROM route_files GROUP BY batch, sample),
samples AS (SELECT batch, results_root, sample FROM locate_samples WHERE sample IS NOT NULL AND rel_path = '' AND is_dir)
SELECT s.batch, s.results_root, s.sample, coalesce(c.routed, 0) AS routed, e.error,
  CASE WHEN coalesce(c.routed, 0) > 0 AND e.error IS NULL THEN 'NORMAL' ELSE 'EMPTY' END AS classification
FROM samples s LEFT JOIN counts c USING (batch, sample) LEFT JOIN errors e USING (batch, sample)
