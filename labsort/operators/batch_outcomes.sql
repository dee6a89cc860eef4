-- One split outcome per batch with samples and an attempt, restated in DuckDB.
-- uses: classify_samples
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY started_at DESC, task_id DESC) AS rn
    FROM split_attempts) WHERE rn = 1
),
per_batch AS (
  SELECT batch, count(*) AS total, count(*) FILTER (WHERE classification = 'NORMAL') AS normal,
    count(*) FILTER (WHERE classification = 'EMPTY') AS empty, count(error) AS failed,
    coalesce(list(results_root || '/' || sample || ': ' || error ORDER BY sample) FILTER (WHERE error IS NOT NULL),
             []) AS errs
  FROM classify_samples GROUP BY batch
)
SELECT a.task_id, a.batch, CAST(0 AS BIGINT) AS size_bytes, a.started_at AS start_time, a.ended_at AS end_time,
  coalesce(CAST(floor((epoch_us(a.ended_at) - epoch_us(a.started_at)) / 1000.0) AS BIGINT), 0) AS duration_ms,
  CASE WHEN a.error_message IS NOT NULL THEN 'FAILED' WHEN p.failed > 0 THEN 'PARTIAL_SUCCESS' ELSE 'SUCCESS' END AS status,
  CAST(1 AS BIGINT) AS order_count,
  CASE WHEN a.error_message IS NULL THEN p.total ELSE 0 END AS sample_total,
  CASE WHEN a.error_message IS NULL THEN p.normal ELSE 0 END AS sample_normal,
  CASE WHEN a.error_message IS NULL THEN p.empty ELSE 0 END AS sample_empty,
  CASE WHEN a.error_message IS NULL THEN p.failed ELSE 0 END AS sample_failed,
  CASE WHEN a.error_message IS NULL THEN '/srv/seqdata/result/' || a.batch END AS output_path,
  left(a.error_message, 2000) AS error_message,
  CASE WHEN a.error_message IS NULL THEN p.errs ELSE [] END AS sample_errors
FROM per_batch p JOIN latest a USING (batch)
