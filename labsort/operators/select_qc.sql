-- Offered files of the QC category, restated in DuckDB.
-- uses: scope_files
SELECT batch, sample, rel_path, name FROM (
  SELECT *, lower(name) AS lname, lower(regexp_extract(name, '(?s)^.+\.([^.]*)$', 1)) AS ext FROM scope_files
)
WHERE (ext = 'png' AND contains(lname, 'coverage'))
   OR (ext IN ('html', 'htm') AND (contains(lname, 'frequency_wave') OR contains(lname, 'plann')))
