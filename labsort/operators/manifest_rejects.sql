-- Dropped manifest rows with their reason, restated in DuckDB.
-- uses: normalize_cells
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir FROM inventory WHERE root = '/srv/seqdata/result'),
books AS (
  SELECT name AS workbook,
    CASE WHEN ends_with(name, '.xlsx') THEN name[1:length(name) - 5] ELSE name[1:length(name) - 4] END AS batch,
    CASE WHEN ends_with(name, '.xlsx') THEN 0 ELSE 1 END AS pref
  FROM tree WHERE NOT contains(path, '/') AND NOT is_dir AND (ends_with(name, '.xlsx') OR ends_with(name, '.xls'))
),
chosen AS (SELECT batch, arg_min(workbook, pref) AS workbook FROM books GROUP BY batch),
cells AS (
  SELECT b.batch, c.row_no, c.col_no, c.value
  FROM chosen b JOIN normalize_cells c ON c.workbook = b.workbook AND c.sheet_no = 0
),
rows AS (
  SELECT batch, row_no, max(value) FILTER (WHERE col_no = 0) AS code,
         row_no = min(row_no) OVER (PARTITION BY batch) AS is_first
  FROM cells GROUP BY batch, row_no
)
SELECT batch, row_no, CASE WHEN is_first THEN 'first_row' ELSE 'blank_code' END AS reason, code
FROM rows
WHERE is_first OR code IS NULL
   OR regexp_matches(code, '^[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
