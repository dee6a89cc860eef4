-- Production codes on more than one row of a batch's manifest, restated in DuckDB.
-- uses: ingest_manifests
SELECT batch, production_code, count(*) AS rows, list(row_no ORDER BY row_no) AS row_nos,
  coalesce(list(DISTINCT order_id ORDER BY order_id) FILTER (WHERE order_id IS NOT NULL), CAST([] AS VARCHAR[])) AS orders
FROM ingest_manifests GROUP BY batch, production_code HAVING count(*) > 1
