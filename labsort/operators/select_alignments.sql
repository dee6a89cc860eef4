-- Offered files of the Bam category, restated in DuckDB.
-- uses: scope_files
SELECT batch, sample, rel_path, name FROM scope_files
WHERE lower(regexp_extract(name, '(?s)^.+\.([^.]*)$', 1)) IN ('bam', 'bai')
