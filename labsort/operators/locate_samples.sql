-- Upload trees, results roots and sample tagging, restated in DuckDB.
WITH inv AS (
  SELECT DISTINCT ON (root, path) root, path, name, is_dir, size, mtime
  FROM inventory WHERE root IN ('/srv/seqdata/inbox', '/srv/seqdata/archive')
),
tagged AS (SELECT *, split_part(path, '/', 1) AS batch, string_split(path, '/') AS p FROM inv),
inbox_batches AS (SELECT DISTINCT batch FROM tagged WHERE root = '/srv/seqdata/inbox'),
trees AS (
  SELECT * FROM tagged WHERE root = '/srv/seqdata/inbox'
  UNION ALL
  SELECT * FROM tagged WHERE root = '/srv/seqdata/archive' AND batch NOT IN (SELECT batch FROM inbox_batches)
),
roots AS (
  SELECT batch, CASE WHEN bool_or(p[2] = 'results') THEN 'results' ELSE '07_results' END AS results_root
  FROM trees WHERE is_dir AND len(p) = 2 AND p[2] IN ('results', '07_results') GROUP BY batch
)
SELECT t.batch, r.results_root,
  CASE WHEN len(p) >= 4 OR (len(p) = 3 AND is_dir) THEN p[3] END AS sample,
  CASE WHEN len(p) <= 2 THEN ''
       WHEN len(p) >= 4 OR (len(p) = 3 AND is_dir) THEN array_to_string(p[4:], '/')
       ELSE p[3] END AS rel_path,
  t.path, t.name, t.is_dir, t.size, t.mtime
FROM trees t JOIN roots r USING (batch) WHERE p[2] = r.results_root
