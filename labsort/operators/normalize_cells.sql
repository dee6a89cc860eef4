-- Text value of every typed spreadsheet cell, restated in DuckDB.
WITH cells AS (
  SELECT DISTINCT ON (workbook, sheet_no, row_no, col_no) * FROM sheet_cells
),
numbers AS (
  SELECT *, CAST(abs(number) AS VARCHAR) AS r FROM cells
),
digits AS (
  SELECT *,
    CASE WHEN contains(r, 'e') THEN replace(split_part(r, 'e', 1), '.', '')
         WHEN split_part(r, '.', 1) <> '0' THEN rtrim(split_part(r, '.', 1) || split_part(r, '.', 2), '0')
         ELSE rtrim(ltrim(split_part(r, '.', 2), '0'), '0') END AS d,
    CASE WHEN contains(r, 'e') THEN CAST(split_part(r, 'e', 2) AS INTEGER)
         WHEN split_part(r, '.', 1) <> '0' THEN length(split_part(r, '.', 1)) - 1
         ELSE -(length(split_part(r, '.', 2)) - length(ltrim(split_part(r, '.', 2), '0')) + 1) END AS e
  FROM numbers
)
SELECT workbook, sheet_no, row_no, col_no, cell_type,
  CASE cell_type
    WHEN 'STRING' THEN regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    WHEN 'FORMULA' THEN text
    WHEN 'BOOLEAN' THEN CAST(flag AS VARCHAR)
    WHEN 'DATE' THEN strftime(timezone('UTC', ts), '%a %b %d %H:%M:%S UTC %Y')
    WHEN 'NUMERIC' THEN CASE
      WHEN number IS NULL THEN NULL
      WHEN number >= 9.223372036854775807e18 THEN '9223372036854775807'
      WHEN number <= -9.223372036854775808e18 THEN '-9223372036854775808'
      WHEN number = floor(number) THEN CAST(CAST(number AS BIGINT) AS VARCHAR)
      WHEN abs(number) >= 0.001 AND abs(number) < 1e7 THEN CAST(number AS VARCHAR)
      ELSE (CASE WHEN number < 0 THEN '-' ELSE '' END) || d[1] || '.'
           || (CASE WHEN length(d) > 1 THEN d[2:] ELSE '0' END) || 'E' || CAST(e AS VARCHAR)
    END
  END AS value
FROM digits
