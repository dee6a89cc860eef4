-- Report lines of every order, in manifest order, restated in DuckDB.
-- uses: parse_manifest, match_samples, order_summary, fasta_lengths
SELECT p.batch, coalesce(p.order_id, '未知订单') AS order_key, o.report_name,
  row_number() OVER (PARTITION BY p.batch, coalesce(p.order_id, '未知订单') ORDER BY p.row_no) AS line,
  p.row_no, p.production_code, p.sample_code AS sample_name, p.sample_type, p.sequencing_project,
  '' AS lab_status, '' AS result_note, '' AS risk_reason, coalesce(p.estimated_fragment_size, '') AS estimated_fragment_size,
  '' AS estimated_plasmid_length,
  CASE WHEN coalesce(f.length, 0) = 0 THEN '' ELSE CAST(f.length AS VARCHAR) END AS delivered_length
FROM parse_manifest p JOIN match_samples m USING (batch, row_no)
JOIN order_summary o ON o.batch = p.batch AND o.order_key = coalesce(p.order_id, '未知订单')
LEFT JOIN fasta_lengths f ON f.batch = m.batch AND f.sample = m.sample
