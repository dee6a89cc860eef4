-- Top-level manifest files with no stage 1 batch folder, restated in DuckDB.
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir FROM inventory WHERE root = '/srv/seqdata/result'),
batches AS (SELECT name AS batch FROM tree WHERE NOT contains(path, '/') AND is_dir AND NOT ends_with(name, '-result')),
books AS (
  SELECT name AS workbook,
    CASE WHEN ends_with(name, '.xlsx') THEN name[1:length(name) - 5] ELSE name[1:length(name) - 4] END AS batch
  FROM tree WHERE NOT contains(path, '/') AND NOT is_dir AND (ends_with(name, '.xlsx') OR ends_with(name, '.xls'))
)
SELECT workbook, batch FROM books WHERE batch NOT IN (SELECT batch FROM batches)
