-- Header and manifest rows of every plate sheet, restated in DuckDB.
-- uses: parse_manifest, plate_layout, manifest_headers
WITH plates AS (SELECT DISTINCT batch, plate_key FROM plate_layout),
body AS (
  SELECT batch, coalesce(plate_no, '未知板号') AS plate_key,
    row_number() OVER (PARTITION BY batch, coalesce(plate_no, '未知板号') ORDER BY row_no) AS row_no,
    [production_code, NULL, order_id, NULL, customer_name, sample_code, sequence, sample_type,
     sequencing_project, NULL, estimated_fragment_size, NULL, NULL, plate_no, well_no, barcode,
     concentration, remark] AS cells
  FROM parse_manifest
)
SELECT p.batch, p.plate_key, p.batch || '-result/' || p.batch || '-分板/' || p.plate_key || '.xlsx' AS target_path,
  CAST(0 AS BIGINT) AS row_no, h.headers AS cells
FROM plates p JOIN manifest_headers h USING (batch)
UNION ALL
SELECT p.batch, p.plate_key, p.batch || '-result/' || p.batch || '-分板/' || p.plate_key || '.xlsx' AS target_path,
  b.row_no, b.cells
FROM plates p JOIN body b USING (batch, plate_key)
