-- Manifest rows matching no sample folder, restated in DuckDB.
-- uses: match_samples
SELECT batch, row_no, production_code FROM match_samples WHERE sample IS NULL
