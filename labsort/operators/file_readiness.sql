-- Readiness per polled file and poll.
WITH files AS (SELECT DISTINCT ON (observed_at, root, path) root, path, observed_at, size FROM size_polls WHERE NOT is_dir),
prev AS (
  SELECT a.path, a.observed_at, a.size,
    (SELECT b.observed_at FROM files b WHERE b.root = a.root AND b.path = a.path
       AND b.observed_at <= a.observed_at - INTERVAL 10 SECOND ORDER BY b.observed_at DESC LIMIT 1) AS before_at
  FROM files a
)
SELECT p.path, p.observed_at, p.size,
  coalesce(p.before_at IS NOT NULL AND p.size > 0 AND p.size = f.size, false) AS ready
FROM prev p LEFT JOIN files f ON f.path = p.path AND f.observed_at = p.before_at
