-- Members, bytes, samples and variant tables per order, restated in DuckDB.
-- uses: order_summary, bundle_entries
SELECT o.batch, o.order_key, o.bundle_name, count(e.seq) AS members,
  CAST(coalesce(sum(coalesce(e.size, 0)), 0) AS BIGINT) AS bytes, count(DISTINCT e.sample) AS samples,
  count(DISTINCT e.kind) FILTER (WHERE e.kind IN ('filtered', 'raw')) AS variant_tables
FROM order_summary o LEFT JOIN bundle_entries e USING (batch, order_key)
GROUP BY o.batch, o.order_key, o.bundle_name
