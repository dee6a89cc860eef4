-- Files, bytes and samples routed per batch and category, restated in DuckDB.
-- uses: route_files
SELECT batch, category, count(*) AS files, CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes,
  count(DISTINCT sample) AS samples
FROM route_files GROUP BY batch, category
