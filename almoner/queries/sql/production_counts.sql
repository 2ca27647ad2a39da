-- uses: load_budgets, load_districts, load_installments
SELECT 'fact_beneficiaries' AS table_name, count(*) AS row_count FROM beneficiary_register
UNION ALL SELECT 'dim_district', count(*) FROM load_districts
UNION ALL SELECT 'dim_installment', count(*) FROM load_installments
UNION ALL SELECT 'dim_budget', count(*) FROM load_budgets
