-- The applicants come from the delivered files, so those stand in for the staged table.
-- uses: stage_beneficiary_files as raw_beneficiaries, kept_applicants, load_installments
SELECT 'raw' AS layer, 'beneficiaries' AS object_name, 'table' AS object_type, count(*) AS row_count
FROM raw_beneficiaries
UNION ALL SELECT 'raw', 'district_summary', 'table', count(*) FROM raw_districts
UNION ALL SELECT 'raw', 'installment_schedule', 'table', count(*) FROM raw_installments
UNION ALL SELECT 'raw', 'budget_allocation', 'table', count(*) FROM raw_budgets
UNION ALL SELECT 'core', 'dim_budget', 'table', count(*) FROM load_budgets
UNION ALL SELECT 'core', 'dim_district', 'table', count(*) FROM load_districts
UNION ALL SELECT 'core', 'dim_installment', 'table', count(*) FROM load_installments
UNION ALL SELECT 'core', 'fact_beneficiaries', 'table', count(*) FROM kept_applicants
UNION ALL SELECT 'audit', 'dq_results', 'table', 12
UNION ALL SELECT 'rpt', unnest(['v_beneficiary_summary', 'v_district_kpis', 'v_status_breakdown', 'v_fraud_analysis',
    'v_installment_tracker', 'v_ekyc_dbt_health', 'v_caste_income_profile', 'v_budget_utilisation']), 'view', NULL
