-- Rows, matched rows and distinct samples per plate, restated in DuckDB.
-- uses: parse_manifest, match_samples
SELECT p.batch, coalesce(p.plate_no, '未知板号') AS plate_key, count(*) AS manifest_rows,
  count(m.sample) AS matched_rows, count(DISTINCT m.sample) AS samples
FROM parse_manifest p JOIN match_samples m USING (batch, row_no)
GROUP BY p.batch, coalesce(p.plate_no, '未知板号')
