-- Where each ordered sample stands, restated in DuckDB.
-- uses: ingest_manifests, locate_samples, sample_health, delivery_status
WITH latest AS (
  SELECT batch, task_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY started_at DESC, task_id DESC) AS rn
    FROM split_attempts) WHERE rn = 1
),
errors AS (
  SELECT c.batch, c.sample, min(c.error) AS error
  FROM copy_errors c JOIN latest l ON c.batch = l.batch AND c.task_id = l.task_id GROUP BY c.batch, c.sample
),
uploads AS (SELECT DISTINCT batch, sample FROM locate_samples WHERE sample IS NOT NULL),
found AS (
  SELECT m.batch, m.row_no, m.production_code, m.order_id,
    (SELECT min(h.sample) FROM sample_health h WHERE h.batch = m.batch AND starts_with(h.sample, m.production_code)) AS placed,
    (SELECT min(u.sample) FROM uploads u WHERE u.batch = m.batch AND starts_with(u.sample, m.production_code)) AS sent
  FROM ingest_manifests m
)
SELECT f.batch, f.row_no, f.production_code, f.order_id, coalesce(f.placed, f.sent) AS sample,
  CASE WHEN coalesce(f.placed, f.sent) IS NULL THEN 'missing' WHEN f.placed IS NULL THEN 'uploaded'
       WHEN h.failed THEN 'failed' WHEN d.status = 'delivered' THEN 'delivered' ELSE 'sorted' END AS stage,
  e.error
FROM found f
LEFT JOIN sample_health h ON h.batch = f.batch AND h.sample = f.placed
LEFT JOIN delivery_status d ON d.batch = f.batch
LEFT JOIN errors e ON e.batch = f.batch AND e.sample = coalesce(f.placed, f.sent)
