-- Files each non-gated sample offers for routing, restated in DuckDB.
-- uses: locate_samples, profile_samples
WITH offered AS (
  SELECT e.batch, e.sample, e.rel_path, e.name, e.size, e.mtime, pr.sample_type,
         string_split(e.rel_path, '/') AS rp
  FROM locate_samples e JOIN profile_samples pr USING (batch, sample)
  WHERE NOT pr.gated AND NOT e.is_dir AND e.rel_path <> ''
)
SELECT batch, sample, rel_path, name, size, mtime FROM offered
WHERE (sample_type = 'B' OR starts_with(rel_path, 'reference_analysis/'))
  AND NOT list_has_any(
    CASE WHEN sample_type = 'A' THEN rp[1:len(rp) - 1] ELSE list_concat([sample], rp[1:len(rp) - 1]) END,
    ['Bam', 'Var', 'Sequence', 'QC'])
