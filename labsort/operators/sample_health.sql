-- Failed = no category folder of the sorted sample has any entry.
WITH tree AS (SELECT DISTINCT ON (path) path, name, is_dir, string_split(path, '/') AS p FROM inventory
              WHERE root = '/srv/seqdata/result'),
batches AS (SELECT name AS batch FROM tree WHERE len(p) = 1 AND is_dir AND NOT ends_with(name, '-result')),
samples AS (SELECT p[1] AS batch, p[2] AS sample FROM tree WHERE len(p) = 2 AND is_dir),
content AS (SELECT DISTINCT p[1] AS batch, p[2] AS sample FROM tree
            WHERE len(p) = 4 AND p[3] IN ('Bam', 'Var', 'Sequence', 'QC'))
SELECT s.batch, s.sample, c.sample IS NULL AS failed
FROM samples s LEFT JOIN content c USING (batch, sample)
WHERE s.batch IN (SELECT batch FROM batches)
