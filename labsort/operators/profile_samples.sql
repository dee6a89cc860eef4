-- Gate and type of every sample from its direct children, restated in DuckDB.
-- uses: locate_samples
WITH children AS (
  SELECT *, lower(regexp_extract(name, '(?s)^.+\.([^.]*)$', 1)) AS ext
  FROM locate_samples WHERE sample IS NOT NULL AND NOT contains(rel_path, '/')
),
agg AS (
  SELECT batch, sample,
    bool_or(rel_path <> '' AND is_dir AND lower(name) = 'reference_analysis') AS has_ref,
    bool_or(rel_path <> '' AND NOT is_dir AND ext = 'ab1') AS has_ab1,
    bool_or(rel_path <> '' AND is_dir AND name = 'reference_analysis') AS exact_ref,
    bool_or(rel_path = '' AND is_dir) AS is_sample
  FROM children GROUP BY batch, sample
)
SELECT batch, sample, has_ref, has_ab1, has_ref AND NOT has_ab1 AS gated,
  CASE WHEN exact_ref THEN 'A' ELSE 'B' END AS sample_type
FROM agg WHERE is_sample
