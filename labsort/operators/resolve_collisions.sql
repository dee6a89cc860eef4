-- A re-run's routed files overlaid on each batch's previous output, restated in DuckDB.
-- uses: route_files
WITH previous AS (
  SELECT DISTINCT ON (path) string_split(path, '/') AS p, size FROM inventory WHERE root = '/srv/seqdata/result' AND NOT is_dir
),
prev_files AS (
  SELECT p[1] AS batch, p[2] AS sample, p[3] AS category, p[4] AS name, size FROM previous
  WHERE len(p) = 4 AND p[3] IN ('Bam', 'Var', 'Sequence', 'QC')
),
run_batches AS (SELECT DISTINCT batch FROM route_files)
SELECT batch, sample, category, name, 'run' AS origin, size FROM route_files
UNION ALL
SELECT v.batch, v.sample, v.category, v.name, 'previous' AS origin, v.size FROM prev_files v
WHERE v.batch IN (SELECT batch FROM run_batches)
  AND NOT EXISTS (SELECT 1 FROM route_files r WHERE r.batch = v.batch AND r.sample = v.sample
                  AND r.category = v.category AND r.name = v.name)
