-- The dense header row of every paired manifest, restated in DuckDB.
-- uses: pair_manifests, normalize_cells
WITH head AS (
  SELECT p.batch, c.col_no, c.value
  FROM pair_manifests p JOIN normalize_cells c ON c.workbook = p.workbook AND c.sheet_no = 0 AND c.row_no = 0
),
widths AS (SELECT batch, max(col_no) AS last_col FROM head GROUP BY batch),
slots AS (SELECT batch, unnest(range(0, last_col + 1)) AS col_no FROM widths),
filled AS (
  SELECT s.batch, s.col_no, CASE WHEN h.col_no IS NULL THEN '' ELSE h.value END AS value
  FROM slots s LEFT JOIN head h USING (batch, col_no)
)
SELECT p.batch, coalesce(f.headers, CAST([] AS VARCHAR[])) AS headers
FROM pair_manifests p
LEFT JOIN (SELECT batch, list(value ORDER BY col_no) AS headers FROM filled GROUP BY batch) f USING (batch)
