-- Delivered length per matched sample from its first FASTA by name, restated in DuckDB.
-- uses: match_samples, scan_lines
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir, string_split(path, '/') AS p FROM inventory
              WHERE root = '/srv/seqdata/result'),
samples AS (SELECT DISTINCT batch, sample FROM match_samples WHERE sample IS NOT NULL),
candidates AS (
  SELECT p[1] AS batch, p[2] AS sample, name, is_dir, path FROM tree
  WHERE len(p) = 4 AND p[3] = 'Sequence' AND ends_with(lower(name), '.fasta')
),
picks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch, sample ORDER BY name) AS rn FROM candidates)
  WHERE rn = 1
),
lengths AS (
  SELECT path, sum(length(regexp_replace(line, '[^A-Z]', '', 'g'))) AS n
  FROM scan_lines WHERE root = '/srv/seqdata/result' AND line_no >= 2 GROUP BY path
)
SELECT s.batch, s.sample, k.name AS fasta_name,
  CAST(CASE WHEN k.is_dir THEN 0 ELSE coalesce(l.n, 0) END AS BIGINT) AS length
FROM samples s LEFT JOIN picks k USING (batch, sample) LEFT JOIN lengths l ON l.path = k.path
