-- Each manifest row's sample folder by code prefix, restated in DuckDB.
-- uses: parse_manifest
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir FROM inventory WHERE root = '/srv/seqdata/result'),
folders AS (
  SELECT split_part(path, '/', 1) AS batch, name FROM tree
  WHERE is_dir AND len(string_split(path, '/')) = 2 AND NOT ends_with(split_part(path, '/', 1), '-result')
    AND split_part(path, '/', 1) IN (SELECT path FROM tree WHERE is_dir AND NOT contains(path, '/'))
)
SELECT m.batch, m.row_no, m.production_code,
  (SELECT min(f.name) FROM folders f WHERE f.batch = m.batch AND starts_with(f.name, m.production_code)) AS sample
FROM parse_manifest m
