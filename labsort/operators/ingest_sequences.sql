-- Sequence records of all delivered FASTA files, restated in DuckDB.
-- uses: scan_lines
WITH tree AS (SELECT DISTINCT path, name, is_dir, string_split(path, '/') AS p FROM inventory WHERE root = '/srv/seqdata/result'),
batches AS (SELECT name AS batch FROM tree WHERE len(p) = 1 AND is_dir AND NOT ends_with(name, '-result')),
files AS (
  SELECT p[1] AS batch, p[2] AS sample, name, path FROM tree
  WHERE len(p) = 4 AND NOT is_dir AND p[3] = 'Sequence' AND regexp_matches(lower(name), '(?s)^.+[.]fasta$') AND p[1] IN (FROM batches)
),
lines AS (
  SELECT f.*, l.line_no, CASE WHEN l.line_no = 1 THEN regexp_replace(l.line, '^\x{FEFF}', '') ELSE l.line END AS line
  FROM files f JOIN scan_lines l ON l.root = '/srv/seqdata/result' AND l.path = f.path AND l.error IS NULL
),
numbered AS (
  SELECT *, starts_with(line, '>') AS head,
    count(*) FILTER (WHERE starts_with(line, '>')) OVER (PARTITION BY path ORDER BY line_no) AS record_no
  FROM lines
),
records AS (
  SELECT batch, sample, name, record_no,
    regexp_replace(max(line[2:]) FILTER (WHERE head), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS header,
    coalesce(string_agg(regexp_replace(line, '[\x00-\x20]', '', 'g'), '' ORDER BY line_no) FILTER (WHERE NOT head), '') AS sequence
  FROM numbered WHERE record_no > 0 GROUP BY batch, sample, name, path, record_no
)
SELECT batch, sample, name, record_no, header, sequence, length(sequence) AS length,
  length(regexp_replace(sequence, '[^CGcg]', '', 'g')) / nullif(length(regexp_replace(sequence, '[^ACGTacgt]', '', 'g')), 0) AS gc
FROM records WHERE regexp_full_match(sequence, '[ACGTRYSWKMBDHVNacgtryswkmbdhvn]*')
