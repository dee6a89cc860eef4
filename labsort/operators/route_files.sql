-- Stage 1 routing restated in DuckDB: upload trees, results root, samples,
-- gate and type, offered files, categories, FASTA preference, collisions.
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
  SELECT batch, CASE WHEN bool_or(name = 'results') THEN 'results' ELSE '07_results' END AS results_root
  FROM trees WHERE is_dir AND len(p) = 2 AND name IN ('results', '07_results') GROUP BY batch
),
entries AS (
  SELECT t.batch, r.results_root,
    CASE WHEN len(p) >= 4 OR (len(p) = 3 AND is_dir) THEN p[3] END AS sample,
    CASE WHEN len(p) <= 2 THEN ''
         WHEN len(p) >= 4 OR (len(p) = 3 AND is_dir) THEN array_to_string(p[4:], '/')
         ELSE p[3] END AS rel_path,
    t.path, t.name, t.is_dir, t.size, t.mtime,
    lower(regexp_extract(t.name, '(?s)^.+\.([^.]*)$', 1)) AS ext
  FROM trees t JOIN roots r USING (batch) WHERE p[2] = r.results_root
),
profiles AS (
  SELECT batch, sample,
    bool_or(rel_path <> '' AND is_dir AND lower(name) = 'reference_analysis') AS has_ref,
    bool_or(rel_path <> '' AND NOT is_dir AND ext = 'ab1') AS has_ab1,
    bool_or(rel_path <> '' AND is_dir AND name = 'reference_analysis') AS exact_ref,
    bool_or(rel_path = '' AND is_dir) AS is_sample
  FROM entries WHERE sample IS NOT NULL AND NOT contains(rel_path, '/')
  GROUP BY batch, sample
),
offered AS (
  SELECT e.*, CASE WHEN pr.exact_ref THEN 'A' ELSE 'B' END AS sample_type,
         string_split(e.rel_path, '/') AS rp
  FROM entries e JOIN profiles pr USING (batch, sample)
  WHERE pr.is_sample AND NOT (pr.has_ref AND NOT pr.has_ab1) AND NOT e.is_dir
),
scoped AS (
  SELECT * FROM offered
  WHERE (sample_type = 'B' OR starts_with(rel_path, 'reference_analysis/'))
    AND NOT list_has_any(
      CASE WHEN sample_type = 'A' THEN rp[1:len(rp) - 1] ELSE list_concat([sample], rp[1:len(rp) - 1]) END,
      ['Bam', 'Var', 'Sequence', 'QC'])
),
fasta_flags AS (
  SELECT batch, sample,
    bool_or(contains(lower(name), 'assembly')) AS has_assembly,
    bool_or(contains(lower(name), 'insertseq')) AS has_insertseq
  FROM scoped
  WHERE ext = 'fasta' AND NOT contains(lower(name), 'all') AND NOT contains(lower(name), 'best')
  GROUP BY batch, sample
),
categorized AS (
  SELECT s.*, CASE
    WHEN ext IN ('bam', 'bai') THEN 'Bam'
    WHEN ext IN ('csv', 'xls', 'xlsx') AND (contains(lower(name), '_filtered') OR contains(lower(name), '_raw')) THEN 'Var'
    WHEN ext = 'ab1' THEN 'Sequence'
    WHEN ext = 'fasta' AND NOT contains(lower(name), 'all') AND NOT contains(lower(name), 'best')
         AND (NOT coalesce(f.has_assembly AND f.has_insertseq, false) OR contains(lower(name), 'insertseq'))
      THEN 'Sequence'
    WHEN (ext = 'png' AND contains(lower(name), 'coverage'))
      OR (ext IN ('html', 'htm') AND (contains(lower(name), 'frequency_wave') OR contains(lower(name), 'plann')))
      THEN 'QC'
  END AS category
  FROM scoped s LEFT JOIN fasta_flags f USING (batch, sample)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch, sample, category, name ORDER BY rel_path DESC) AS rn
  FROM categorized WHERE category IS NOT NULL
)
SELECT batch, sample, category, name, rel_path, path, size, mtime FROM ranked WHERE rn = 1
