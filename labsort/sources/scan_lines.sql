-- Numbered strict UTF-8 lines of every file, one error row per bad file, restated in DuckDB.
WITH files AS (SELECT DISTINCT ON (root, path) root, path, content FROM file_contents),
decoded AS (SELECT root, path, try(decode(content)) AS text FROM files),
split AS (
  SELECT root, path,
    string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM decoded WHERE text IS NOT NULL AND text <> ''
)
SELECT root, path, CAST(generate_subscripts(ls, 1) AS BIGINT) AS line_no, unnest(ls) AS line,
  CAST(NULL AS VARCHAR) AS error
FROM split
UNION ALL
SELECT root, path, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), 'invalid UTF-8 byte sequence'
FROM decoded WHERE text IS NULL
