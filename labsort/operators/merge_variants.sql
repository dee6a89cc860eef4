-- Merged filtered and raw variant tables per order, restated in DuckDB.
-- uses: bundle_entries, scan_lines
WITH members AS (SELECT batch, order_key, kind, seq, path FROM bundle_entries WHERE kind IN ('filtered', 'raw')),
present AS (SELECT DISTINCT path FROM file_contents WHERE root = '/srv/seqdata/result'),
broken AS (
  SELECT DISTINCT m.batch, m.order_key, m.kind FROM members m
  WHERE m.path NOT IN (SELECT path FROM present)
     OR m.path IN (SELECT path FROM scan_lines WHERE root = '/srv/seqdata/result' AND error IS NOT NULL)
),
lines AS (
  SELECT m.batch, m.order_key, m.kind, m.seq, l.line_no,
    CASE WHEN regexp_full_match(l.line, ',+') THEN CAST([] AS VARCHAR[]) ELSE
      list_transform(string_split(regexp_replace(l.line, ',+$', ''), ','),
                     lambda c: regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS cells
  FROM members m JOIN scan_lines l ON l.root = '/srv/seqdata/result' AND l.path = m.path AND l.error IS NULL
  WHERE (m.batch, m.order_key, m.kind) NOT IN (SELECT (batch, order_key, kind) FROM broken)
),
headers AS (
  SELECT batch, order_key, kind, arg_min(cells, seq) AS cells FROM lines WHERE line_no = 1
  GROUP BY batch, order_key, kind
),
body AS (
  SELECT l.batch, l.order_key, l.kind,
    row_number() OVER (PARTITION BY l.batch, l.order_key, l.kind ORDER BY l.seq, l.line_no) AS row_no,
    l.cells[1:len(h.cells)] AS cells
  FROM lines l JOIN headers h USING (batch, order_key, kind) WHERE l.line_no >= 2
)
SELECT batch, order_key, kind,
  CASE kind WHEN 'filtered' THEN 'merged_data.var.xls' ELSE 'merged_data.filt.var.xls' END AS entry_name,
  CAST(0 AS BIGINT) AS row_no, cells
FROM headers
UNION ALL
SELECT batch, order_key, kind,
  CASE kind WHEN 'filtered' THEN 'merged_data.var.xls' ELSE 'merged_data.filt.var.xls' END AS entry_name,
  row_no, cells
FROM body
