-- delivered / pending / no_manifest per stage 1 batch, with its sample folder count.
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir FROM inventory WHERE root = '/srv/seqdata/result'),
batches AS (SELECT name AS batch FROM tree WHERE NOT contains(path, '/') AND is_dir AND NOT ends_with(name, '-result')),
markers AS (SELECT DISTINCT name[1:length(name) - 7] AS batch FROM tree WHERE NOT contains(path, '/') AND ends_with(name, '-result')),
books AS (
  SELECT DISTINCT CASE WHEN ends_with(name, '.xlsx') THEN name[1:length(name) - 5] ELSE name[1:length(name) - 4] END AS batch
  FROM tree WHERE NOT contains(path, '/') AND NOT is_dir AND (ends_with(name, '.xlsx') OR ends_with(name, '.xls'))
),
samples AS (SELECT split_part(path, '/', 1) AS batch, count(*) AS n FROM tree
            WHERE is_dir AND len(string_split(path, '/')) = 2 GROUP BY 1)
SELECT b.batch,
  CASE WHEN b.batch IN (SELECT batch FROM markers) THEN 'delivered'
       WHEN b.batch IN (SELECT batch FROM books) THEN 'pending' ELSE 'no_manifest' END AS status,
  coalesce(s.n, 0) AS samples
FROM batches b LEFT JOIN samples s USING (batch)
