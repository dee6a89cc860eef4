-- Delivered batches and what changed since, restated in DuckDB.
-- uses: delivery_status, pair_manifests
WITH tree AS (SELECT DISTINCT ON (path) path, is_dir, mtime FROM inventory WHERE root = '/srv/seqdata/result'),
delivered AS (
  SELECT s.batch, t.mtime AS delivered_at FROM delivery_status s JOIN tree t ON t.path = s.batch || '-result'
  WHERE s.status = 'delivered'
),
changed AS (
  SELECT d.batch, t.mtime, false AS book FROM delivered d JOIN tree t ON starts_with(t.path, d.batch || '/')
  WHERE NOT t.is_dir AND t.mtime > d.delivered_at
  UNION ALL
  SELECT d.batch, t.mtime, true FROM delivered d JOIN pair_manifests p USING (batch) JOIN tree t ON t.path = p.workbook
  WHERE t.mtime > d.delivered_at
)
SELECT d.batch, d.delivered_at, coalesce(bool_or(c.book), false) AS manifest_changed,
  count(*) FILTER (WHERE NOT c.book) AS changed_files, max(c.mtime) AS last_change, count(c.batch) > 0 AS stale
FROM delivered d LEFT JOIN changed c USING (batch) GROUP BY d.batch, d.delivered_at
