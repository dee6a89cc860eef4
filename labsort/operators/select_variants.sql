-- Offered files of the Var category, restated in DuckDB.
-- uses: scope_files
SELECT batch, sample, rel_path, name FROM scope_files
WHERE lower(regexp_extract(name, '(?s)^.+\.([^.]*)$', 1)) IN ('csv', 'xls', 'xlsx')
  AND (contains(lower(name), '_filtered') OR contains(lower(name), '_raw'))
