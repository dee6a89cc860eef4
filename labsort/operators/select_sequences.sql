-- Offered files of the Sequence category, restated in DuckDB.
-- uses: scope_files, prefer_fasta
SELECT batch, sample, rel_path, name FROM scope_files
WHERE lower(regexp_extract(name, '(?s)^.+\.([^.]*)$', 1)) = 'ab1'
UNION ALL
SELECT batch, sample, rel_path, name FROM prefer_fasta
