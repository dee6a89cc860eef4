-- Ordered members of every order's delivery ZIP, restated in DuckDB.
-- uses: parse_manifest, match_samples, sample_health
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir, size, string_split(path, '/') AS p FROM inventory
              WHERE root = '/srv/seqdata/result'),
rows AS (
  SELECT p.batch, coalesce(p.order_id, '未知订单') AS order_key, p.row_no, m.sample
  FROM parse_manifest p JOIN match_samples m USING (batch, row_no)
  JOIN sample_health h ON h.batch = m.batch AND h.sample = m.sample AND NOT h.failed
),
files AS (
  SELECT p[1] AS batch, p[2] AS sample, p[3] AS folder, name, path, size,
    CASE p[3] WHEN 'Bam' THEN 'bam' WHEN 'QC' THEN 'qc' WHEN 'Sequence' THEN 'sequence'
      ELSE CASE WHEN contains(lower(name), '_filtered') THEN 'filtered'
                WHEN contains(lower(name), '_raw') THEN 'raw' END END AS kind
  FROM tree WHERE len(p) = 4 AND p[3] IN ('Bam', 'QC', 'Sequence', 'Var') AND NOT is_dir
),
members AS (
  SELECT r.batch, r.order_key, f.folder || '/' || f.name AS entry_name, f.kind, r.sample, r.row_no, f.path, f.size,
    f.name, list_position(['bam', 'qc', 'sequence', 'filtered', 'raw'], f.kind) AS kind_rank
  FROM rows r JOIN files f ON f.batch = r.batch AND f.sample = r.sample
  WHERE f.kind IS NOT NULL
)
SELECT batch, order_key,
  row_number() OVER (PARTITION BY batch, order_key ORDER BY kind_rank, row_no, name) AS seq,
  entry_name, kind, sample, row_no, path, size,
  count(*) OVER (PARTITION BY batch, order_key, entry_name) > 1 AS duplicate
FROM members
