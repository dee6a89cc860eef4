-- START and completion or failure events per batch outcome, restated in DuckDB.
-- uses: batch_outcomes
WITH texts AS (
  SELECT *,
    CASE WHEN start_time IS NULL THEN 'null'
         WHEN strftime(start_time, '%f') = '000000' AND strftime(start_time, '%S') = '00' THEN strftime(start_time, '%Y-%m-%dT%H:%M')
         WHEN strftime(start_time, '%f') = '000000' THEN strftime(start_time, '%Y-%m-%dT%H:%M:%S')
         WHEN ends_with(strftime(start_time, '%f'), '000') THEN strftime(start_time, '%Y-%m-%dT%H:%M:%S.') || strftime(start_time, '%f')[1:3]
         ELSE strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') END AS s,
    CASE WHEN end_time IS NULL THEN 'null'
         WHEN strftime(end_time, '%f') = '000000' AND strftime(end_time, '%S') = '00' THEN strftime(end_time, '%Y-%m-%dT%H:%M')
         WHEN strftime(end_time, '%f') = '000000' THEN strftime(end_time, '%Y-%m-%dT%H:%M:%S')
         WHEN ends_with(strftime(end_time, '%f'), '000') THEN strftime(end_time, '%Y-%m-%dT%H:%M:%S.') || strftime(end_time, '%f')[1:3]
         ELSE strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') END AS e
  FROM batch_outcomes
)
SELECT task_id, batch, 1 AS seq, 'START' AS event, 'INFO' AS level,
  '[TASK][START] taskId=' || task_id || ' | zipName=' || batch || ' | zipSizeBytes=0 | startTime=' || s AS message
FROM texts
UNION ALL
SELECT task_id, batch, 2 AS seq,
  CASE WHEN status = 'FAILED' THEN 'FAILED' ELSE 'COMPLETE' END AS event,
  CASE status WHEN 'FAILED' THEN 'ERROR' WHEN 'PARTIAL_SUCCESS' THEN 'WARN' ELSE 'INFO' END AS level,
  CASE WHEN status = 'FAILED' THEN
    '[TASK][FAILED] taskId=' || task_id || ' | zipName=' || batch || ' | endTime=' || e
      || ' | errorMessage=' || coalesce(error_message, 'null')
  ELSE
    '[TASK][COMPLETE] taskId=' || task_id || ' | zipName=' || batch || ' | status=' || status
      || ' | startTime=' || s || ' | endTime=' || e || ' | durationMs=' || CAST(duration_ms AS VARCHAR)
      || ' | orderCount=1 | sampleTotal=' || CAST(sample_total AS VARCHAR)
      || ' | sampleNormal=' || CAST(sample_normal AS VARCHAR) || ' | sampleEmpty=' || CAST(sample_empty AS VARCHAR)
      || ' | sampleFailed=' || CAST(sample_failed AS VARCHAR)
      || CASE WHEN output_path IS NULL THEN '' ELSE ' | outputZipPath=' || output_path END
      || CASE WHEN len(sample_errors) > 0 THEN ' | sampleErrors=' || array_to_string(sample_errors, '; ') ELSE '' END
  END AS message
FROM texts
