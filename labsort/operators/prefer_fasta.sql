-- FASTA files kept per sample, restated in DuckDB.
-- uses: scope_files
WITH fasta AS (
  SELECT *, lower(name) AS lname FROM scope_files
  WHERE lower(regexp_extract(name, '(?s)^.+\.([^.]*)$', 1)) = 'fasta'
),
kept AS (SELECT * FROM fasta WHERE NOT contains(lname, 'all') AND NOT contains(lname, 'best')),
flags AS (
  SELECT batch, sample, bool_or(contains(lname, 'assembly')) AND bool_or(contains(lname, 'insertseq')) AS both_kinds
  FROM kept GROUP BY batch, sample
)
SELECT k.batch, k.sample, k.rel_path, k.name
FROM kept k JOIN flags f USING (batch, sample)
WHERE NOT f.both_kinds OR contains(k.lname, 'insertseq')
