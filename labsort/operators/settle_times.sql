-- Time each upload took to settle, restated in DuckDB.
-- uses: batch_readiness
WITH marked AS (
  SELECT *, ready AND NOT coalesce(lag(ready) OVER (PARTITION BY batch ORDER BY observed_at), false) AS settles
  FROM batch_readiness
),
numbered AS (
  SELECT *, 1 + coalesce(sum(CAST(settles AS INTEGER)) OVER (PARTITION BY batch ORDER BY observed_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS upload_no
  FROM marked
)
SELECT batch, CAST(upload_no AS BIGINT) AS upload_no, min(observed_at) AS watched_from,
  max(observed_at) FILTER (WHERE settles) AS ready_at,
  (epoch_us(max(observed_at) FILTER (WHERE settles)) - epoch_us(min(observed_at))) / 1000000.0 AS wait_seconds,
  count(*) AS polls, max(total_bytes) FILTER (WHERE settles) AS total_bytes
FROM numbered GROUP BY batch, upload_no
HAVING bool_or(settles)
