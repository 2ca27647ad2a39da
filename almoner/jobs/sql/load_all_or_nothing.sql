-- uses: screened_budgets, screened_districts, screened_installments, screened_applicants
WITH known_applicants AS (
    SELECT is_kept FROM screened_applicants WHERE NOT EXISTS (FROM screened_districts WHERE NOT is_kept)
),
counts(table_name, rows_staged, rows_tested, rows_valid) AS (
    SELECT 'dim_budget', count(*), count(*), count(*) FILTER (is_kept) FROM screened_budgets
    UNION ALL
    SELECT 'dim_district', count(*), count(*), count(*) FILTER (is_kept) FROM screened_districts
    UNION ALL
    SELECT 'dim_installment', count(*), count(*),
           if(EXISTS (FROM screened_budgets WHERE NOT is_kept), 0, count(*) FILTER (is_sound AND is_budgeted))
    FROM screened_installments
    UNION ALL
    SELECT 'fact_beneficiaries', (SELECT count(*) FROM raw_beneficiaries), count(*), count(*) FILTER (is_kept)
    FROM known_applicants
)
SELECT table_name, rows_staged, rows_staged - rows_tested AS rows_skipped, rows_tested - rows_valid AS rows_violating,
       if(rows_violating > 0, 'aborted', 'loaded') AS outcome, if(rows_violating > 0, 0, rows_tested) AS rows_loaded
FROM counts
