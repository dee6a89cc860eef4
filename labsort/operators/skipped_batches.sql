-- Upload batches a split skips, restated in DuckDB.
-- uses: locate_samples
WITH inv AS (
  SELECT DISTINCT ON (root, path) root, path, is_dir
  FROM inventory WHERE root IN ('/srv/seqdata/inbox', '/srv/seqdata/archive')
),
inbox_batches AS (SELECT DISTINCT split_part(path, '/', 1) AS batch FROM inv WHERE root = '/srv/seqdata/inbox'),
batches AS (
  SELECT DISTINCT path AS batch FROM inv
  WHERE is_dir AND NOT contains(path, '/')
    AND (root = '/srv/seqdata/inbox' OR path NOT IN (SELECT batch FROM inbox_batches))
),
rooted AS (SELECT DISTINCT batch FROM locate_samples),
sampled AS (SELECT DISTINCT batch FROM locate_samples WHERE sample IS NOT NULL AND rel_path = '' AND is_dir)
SELECT b.batch, CASE WHEN r.batch IS NULL THEN 'no_results_root' ELSE 'no_samples' END AS reason
FROM batches b LEFT JOIN rooted r USING (batch) LEFT JOIN sampled s USING (batch)
WHERE s.batch IS NULL
