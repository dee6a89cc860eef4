-- Circular sequences delivered under several orders, restated in DuckDB by trying every rotation.
-- uses: ingest_sequences, parse_manifest, match_samples
WITH orders AS (
  SELECT DISTINCT batch, s.sample, m.order_id FROM match_samples s JOIN parse_manifest m USING (batch, row_no)
  WHERE s.sample IS NOT NULL AND m.order_id IS NOT NULL
),
records AS (SELECT *, upper(sequence) AS one FROM ingest_sequences WHERE length > 0 AND (batch, sample) IN (SELECT (batch, sample) FROM orders)),
strands AS (
  SELECT DISTINCT one, one AS strand FROM records
  UNION SELECT one, reverse(translate(one, 'ACGTRYKMBVDH', 'TGCAYRMKVBHD')) FROM records
),
starts AS (SELECT one, strand, unnest(range(1, length(one) + 1)) AS first FROM strands),
ids AS (SELECT one, md5(min(substr(strand || strand, first, length(one)))) AS match_id FROM starts GROUP BY one),
placed AS (SELECT i.match_id, r.batch, r.sample, r.name, r.record_no, o.order_id, r.length
           FROM records r JOIN ids i USING (one) JOIN orders o ON o.batch = r.batch AND o.sample = r.sample),
several AS (SELECT match_id, count(DISTINCT order_id) AS orders FROM placed GROUP BY match_id HAVING count(DISTINCT order_id) > 1)
SELECT p.*, s.orders FROM placed p JOIN several s USING (match_id)
