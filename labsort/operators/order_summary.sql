-- One row per customer order of each paired manifest, restated in DuckDB.
-- uses: parse_manifest, match_samples, sample_health
WITH rows AS (
  SELECT p.batch, coalesce(p.order_id, '未知订单') AS order_key, p.row_no, p.customer_name,
    coalesce(NOT h.failed, false) AS ok
  FROM parse_manifest p JOIN match_samples m USING (batch, row_no)
  LEFT JOIN sample_health h ON h.batch = m.batch AND h.sample = m.sample
),
orders AS (
  SELECT batch, order_key, arg_min_null(customer_name, row_no) AS customer_name, count(*) AS rows,
    count(*) FILTER (WHERE ok) AS ok_rows
  FROM rows GROUP BY batch, order_key
)
SELECT batch, order_key, customer_name, rows, ok_rows, ok_rows = 0 AS all_failed,
  coalesce(customer_name, 'null') || '-' || order_key || '-测序明细.xlsx' AS report_name,
  coalesce(customer_name, 'null') || '-' || order_key || '-测序结果' || CASE WHEN ok_rows = 0 THEN 'NO' ELSE '' END
    || '.zip' AS bundle_name
FROM orders
