-- Manifest rows of every workbook in the result root, orphans included, restated in DuckDB.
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
firsts AS (SELECT batch, min(row_no) AS first_row FROM cells GROUP BY batch),
rows AS (
  SELECT c.batch, c.row_no,
    max(value) FILTER (WHERE col_no = 0) AS production_code, max(value) FILTER (WHERE col_no = 2) AS order_id,
    max(value) FILTER (WHERE col_no = 4) AS customer_name, max(value) FILTER (WHERE col_no = 5) AS sample_code,
    max(value) FILTER (WHERE col_no = 6) AS sequence, max(value) FILTER (WHERE col_no = 7) AS sample_type,
    max(value) FILTER (WHERE col_no = 8) AS sequencing_project,
    max(value) FILTER (WHERE col_no = 10) AS estimated_fragment_size,
    max(value) FILTER (WHERE col_no = 13) AS plate_no, max(value) FILTER (WHERE col_no = 14) AS well_no,
    max(value) FILTER (WHERE col_no = 15) AS barcode, max(value) FILTER (WHERE col_no = 16) AS concentration,
    max(value) FILTER (WHERE col_no = 17) AS remark
  FROM cells c JOIN firsts f ON c.batch = f.batch AND c.row_no > f.first_row
  GROUP BY c.batch, c.row_no
)
SELECT * FROM rows
WHERE production_code IS NOT NULL
  AND NOT regexp_matches(production_code,
    '^[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
