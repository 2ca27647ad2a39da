-- Staged districts, and whether each is valid and the only one of its name.
-- uses: staged_records
SELECT v, is_valid AND count(*) OVER (PARTITION BY lower(v['district'])) = 1 AS is_kept
FROM staged_records
WHERE table_name = 'raw_districts'
