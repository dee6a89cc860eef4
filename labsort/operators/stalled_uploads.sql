-- Uploads whose latest poll is not ready, restated in DuckDB.
-- uses: batch_readiness
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY observed_at DESC) AS rn FROM batch_readiness
)
SELECT batch, count(*) AS polls, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
  max(total_bytes) FILTER (WHERE rn = 1) AS last_total_bytes,
  coalesce(bool_or(ready) FILTER (WHERE rn > 1), false) AS ever_ready
FROM ranked GROUP BY batch
HAVING NOT bool_or(ready) FILTER (WHERE rn = 1)
