-- Staged budgets, and whether each is valid and alone in its fiscal year.
-- uses: staged_records
SELECT v, is_valid AND count(*) OVER (PARTITION BY lower(v['fiscal_year'])) = 1 AS is_kept
FROM staged_records
WHERE table_name = 'raw_budgets'
