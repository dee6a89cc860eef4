-- Readiness per batch and poll: equal non-zero total at the latest poll at least 10 s earlier.
WITH polls AS (SELECT DISTINCT ON (observed_at, root, path) * FROM size_polls),
sizes AS (
  SELECT split_part(path, '/', 1) AS batch, observed_at,
    coalesce(sum(CASE WHEN NOT is_dir AND NOT starts_with(name, '.')
      AND lower(name) NOT IN ('thumbs.db', 'desktop.ini', '.ds_store', 'ntuser.dat', 'iconcache.db')
      THEN coalesce(size, 0) ELSE 0 END), 0) AS total_bytes
  FROM polls GROUP BY 1, 2
),
prev AS (
  SELECT a.batch, a.observed_at, a.total_bytes,
    (SELECT b.total_bytes FROM sizes b WHERE b.batch = a.batch
       AND b.observed_at <= a.observed_at - INTERVAL 10 SECOND ORDER BY b.observed_at DESC LIMIT 1) AS before
  FROM sizes a
)
SELECT batch, observed_at, CAST(total_bytes AS BIGINT) AS total_bytes,
  coalesce(total_bytes > 0 AND total_bytes = before, false) AS ready
FROM prev
