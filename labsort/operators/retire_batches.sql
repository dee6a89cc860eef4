-- The inbox and archive listing after retiring attempted batches (archive mode), restated in DuckDB.
-- uses: batch_outcomes
WITH listing AS (
  SELECT DISTINCT root, path, name, is_dir, size, mtime, split_part(path, '/', 1) AS batch FROM inventory
  WHERE root IN ('/srv/seqdata/inbox', '/srv/seqdata/archive')
),
attempted AS (
  SELECT DISTINCT batch FROM batch_outcomes WHERE batch IN (SELECT batch FROM listing WHERE root = '/srv/seqdata/inbox')
)
SELECT DISTINCT * EXCLUDE (batch) FROM (
  SELECT * FROM listing WHERE root = '/srv/seqdata/inbox' AND batch NOT IN (SELECT batch FROM attempted)
  UNION ALL
  SELECT * FROM listing WHERE root = '/srv/seqdata/archive' AND batch NOT IN (SELECT batch FROM attempted)
  UNION ALL
  SELECT '/srv/seqdata/archive' AS root, path, name, is_dir, size, mtime, batch FROM listing
  WHERE root = '/srv/seqdata/inbox' AND batch IN (SELECT batch FROM attempted)
)
