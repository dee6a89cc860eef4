-- Variant calls of all delivered CSV files, restated in DuckDB.
-- uses: scan_lines
WITH tree AS (SELECT DISTINCT path, name, is_dir, string_split(path, '/') AS p FROM inventory WHERE root = '/srv/seqdata/result'),
batches AS (SELECT name AS batch FROM tree WHERE len(p) = 1 AND is_dir AND NOT ends_with(name, '-result')),
files AS (
  SELECT p[1] AS batch, p[2] AS sample, name, path FROM tree
  WHERE len(p) = 4 AND NOT is_dir AND p[3] = 'Var' AND regexp_matches(lower(name), '^.+[.]csv$') AND p[1] IN (FROM batches)
),
lines AS (
  SELECT f.*, l.line_no, CASE WHEN l.line_no = 1 THEN regexp_replace(l.line, '^\x{FEFF}', '') ELSE l.line END AS line
  FROM files f JOIN scan_lines l ON l.root = '/srv/seqdata/result' AND l.path = f.path AND l.error IS NULL
),
cells AS (
  SELECT *, list_transform(
    list_transform(regexp_extract_all(line || ',', '((?:[^",]+|"[^"]*")*),', 1),
                   lambda c: regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
    lambda c: CASE WHEN length(c) > 1 AND starts_with(c, '"') AND ends_with(c, '"')
                   THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
  FROM lines
),
headers AS (SELECT path, list_transform(cells, lambda c: lower(c)) AS names FROM cells WHERE line_no = 1),
fields AS (
  SELECT c.batch, c.sample, c.name, c.line_no,
    nullif(cells[list_position(names, 'pos')], '') AS pos, nullif(cells[list_position(names, 'ref')], '') AS ref,
    nullif(cells[list_position(names, 'alt')], '') AS alt, nullif(cells[list_position(names, 'depth')], '') AS depth,
    nullif(cells[list_position(names, 'freq')], '') AS freq, nullif(cells[list_position(names, 'note')], '') AS note
  FROM cells c JOIN headers h ON h.path = c.path
  WHERE c.line_no > 1 AND length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 0 AND len(list_filter(cells, lambda x: x <> '')) > 0
)
SELECT batch, sample, name,
  CASE WHEN contains(lower(name), '_filtered') THEN 'filtered' WHEN contains(lower(name), '_raw') THEN 'raw' END AS kind,
  line_no, CAST(pos AS BIGINT) AS pos, ref, alt, CAST(depth AS BIGINT) AS depth, CAST(freq AS DOUBLE) AS freq, note
FROM fields
WHERE regexp_full_match(pos, '[0-9]{1,18}') AND (depth IS NULL OR regexp_full_match(depth, '[0-9]{1,18}'))
  AND (freq IS NULL OR regexp_full_match(freq, '[0-9]+([.][0-9]+)?'))
