-- Sorted result tree against routing of the upload tree, restated in DuckDB.
-- uses: route_files
WITH tree AS (SELECT DISTINCT ON (path) path, is_dir, string_split(path, '/') AS p FROM inventory
              WHERE root = '/srv/seqdata/result'),
actual AS (
  SELECT DISTINCT p[1] AS batch, p[2] AS sample, p[3] AS category, p[4] AS name FROM tree
  WHERE NOT is_dir AND len(p) = 4 AND p[3] IN ('Bam', 'Var', 'Sequence', 'QC')
),
expected AS (SELECT DISTINCT batch, sample, category, name FROM route_files),
audited AS (
  SELECT batch FROM expected INTERSECT SELECT path FROM tree WHERE is_dir AND len(p) = 1
)
SELECT coalesce(e.batch, a.batch) AS batch, coalesce(e.sample, a.sample) AS sample,
  coalesce(e.category, a.category) AS category, coalesce(e.name, a.name) AS name,
  CASE WHEN e.batch IS NULL THEN 'unexpected' WHEN a.batch IS NULL THEN 'missing' ELSE 'match' END AS status
FROM (SELECT * FROM expected WHERE batch IN (SELECT batch FROM audited)) e
FULL JOIN (SELECT * FROM actual WHERE batch IN (SELECT batch FROM audited)) a
  ON e.batch = a.batch AND e.sample = a.sample AND e.category = a.category AND e.name = a.name
