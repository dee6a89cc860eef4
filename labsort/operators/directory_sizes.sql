-- Visible bytes and files per uploading batch and poll.
WITH polls AS (
  SELECT DISTINCT ON (observed_at, root, path) * FROM size_polls
)
SELECT split_part(path, '/', 1) AS batch, observed_at,
  CAST(coalesce(sum(CASE WHEN NOT is_dir AND NOT starts_with(name, '.')
      AND lower(name) NOT IN ('thumbs.db', 'desktop.ini', '.ds_store', 'ntuser.dat', 'iconcache.db')
      THEN coalesce(size, 0) ELSE 0 END), 0) AS BIGINT) AS total_bytes,
  count(*) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.')
      AND lower(name) NOT IN ('thumbs.db', 'desktop.ini', '.ds_store', 'ntuser.dat', 'iconcache.db')) AS files
FROM polls GROUP BY 1, 2
