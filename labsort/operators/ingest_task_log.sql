-- Task log events restated in DuckDB: one row per event line, continuation
-- lines appended to the nearest earlier line of their file.
WITH lines AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM task_log
),
owned AS (
  SELECT *, max(CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN line_no END)
              OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS head
  FROM lines
),
texts AS (
  SELECT log_file, head AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM owned WHERE head IS NOT NULL GROUP BY log_file, head
),
matched AS (
  SELECT log_file, line_no,
    regexp_extract(text, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[[^\]]*\] +(\S+) +\S+ - \[TASK\]\[(START|COMPLETE|FAILED)\] ?(.*)$',
                   ['ts', 'level', 'event', 'msg']) AS g
  FROM texts
),
parts AS (
  SELECT log_file, line_no, g.ts, g.level, g.event, string_split(g.msg, ' | ') AS parts
  FROM matched WHERE g.event <> ''
),
cut AS (
  SELECT *, list_position(list_transform(parts, lambda p: starts_with(p, 'errorMessage=') OR starts_with(p, 'sampleErrors=')), true) AS c
  FROM parts
),
split AS (
  SELECT *, CASE WHEN c IS NULL THEN parts ELSE parts[1:c - 1] END AS pairs,
         CASE WHEN c IS NULL THEN NULL ELSE array_to_string(parts[c:], ' | ') END AS tail
  FROM cut
),
events AS (
  SELECT log_file, line_no, TRY_CAST(ts AS TIMESTAMP) AS logged_at, level, event,
    substr(list_filter(pairs, lambda p: starts_with(p, 'taskId='))[1], 8) AS task_id,
    substr(list_filter(pairs, lambda p: starts_with(p, 'zipName='))[1], 9) AS batch,
    substr(list_filter(pairs, lambda p: starts_with(p, 'status='))[1], 8) AS status,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'startTime='))[1], 11) AS TIMESTAMP) AS start_time,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'endTime='))[1], 9) AS TIMESTAMP) AS end_time,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'durationMs='))[1], 12) AS BIGINT) AS duration_ms,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'sampleTotal='))[1], 13) AS BIGINT) AS sample_total,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'sampleNormal='))[1], 14) AS BIGINT) AS sample_normal,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'sampleEmpty='))[1], 13) AS BIGINT) AS sample_empty,
    TRY_CAST(substr(list_filter(pairs, lambda p: starts_with(p, 'sampleFailed='))[1], 14) AS BIGINT) AS sample_failed,
    substr(list_filter(pairs, lambda p: starts_with(p, 'outputZipPath='))[1], 15) AS output_path,
    CASE WHEN starts_with(tail, 'errorMessage=') THEN substr(tail, 14) END AS error_message,
    CASE WHEN starts_with(tail, 'sampleErrors=') THEN substr(tail, 14) END AS sample_errors
  FROM split
)
SELECT * FROM events WHERE task_id IS NOT NULL AND logged_at IS NOT NULL
