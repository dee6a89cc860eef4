-- Paired stage 1 batches without a delivery marker, restated in DuckDB.
-- uses: pair_manifests
WITH tree AS (SELECT DISTINCT ON (path) path, name FROM inventory WHERE root = '/srv/seqdata/result')
SELECT batch, workbook FROM pair_manifests
WHERE batch || '-result' NOT IN (SELECT name FROM tree WHERE NOT contains(path, '/'))
