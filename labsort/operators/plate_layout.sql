-- Sample folders per plate folder, plus empty plates, restated in DuckDB.
-- uses: parse_manifest, match_samples
WITH rows AS (
  SELECT p.batch, coalesce(p.plate_no, '未知板号') AS plate_key, m.sample
  FROM parse_manifest p JOIN match_samples m USING (batch, row_no)
)
SELECT DISTINCT batch, plate_key, sample FROM rows WHERE sample IS NOT NULL
UNION ALL
SELECT batch, plate_key, NULL AS sample FROM rows GROUP BY batch, plate_key HAVING count(sample) = 0
