-- Member names occurring more than once in an order's ZIP, restated in DuckDB.
-- uses: bundle_entries
SELECT batch, order_key, entry_name, count(*) AS copies, list(DISTINCT sample ORDER BY sample) AS samples
FROM bundle_entries GROUP BY batch, order_key, entry_name HAVING count(*) > 1
