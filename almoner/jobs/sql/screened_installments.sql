-- Staged payment runs with their fiscal year, and whether each is valid, budgeted and the only one of its number.
-- uses: staged_records, load_budgets
WITH dated AS (
    SELECT *, year(v['credit_date']::DATE) - (month(v['credit_date']::DATE) < 4)::INT AS first_year,
           printf('%d-%02d', first_year, (first_year + 1) % 100) AS fiscal_year
    FROM staged_records
    WHERE table_name = 'raw_installments'
)
SELECT v, fiscal_year, fiscal_year IN (SELECT fiscal_year FROM load_budgets) AS is_budgeted,
       is_valid AND count(*) OVER (PARTITION BY v['installment_no']) = 1 AS is_sound
FROM dated
