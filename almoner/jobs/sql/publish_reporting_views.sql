-- uses: v_beneficiary_summary, v_district_kpis, v_status_breakdown, v_fraud_analysis, v_installment_tracker
-- uses: v_ekyc_dbt_health, v_caste_income_profile, v_budget_utilisation
SELECT view_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'v_beneficiary_summary', count(*), sum(is_active) FROM v_beneficiary_summary
    UNION ALL SELECT 'v_district_kpis', count(*), sum(total_disbursed_rs) FROM v_district_kpis
    UNION ALL SELECT 'v_status_breakdown', count(*), sum(beneficiary_count) FROM v_status_breakdown
    UNION ALL SELECT 'v_fraud_analysis', count(*), sum(fraudulent_amount_rs) FROM v_fraud_analysis
    UNION ALL SELECT 'v_installment_tracker', count(*), sum(beneficiaries_paid) FROM v_installment_tracker
    UNION ALL SELECT 'v_ekyc_dbt_health', count(*), sum(dbt_failed) FROM v_ekyc_dbt_health
    UNION ALL SELECT 'v_caste_income_profile', count(*), sum(grievances_filed) FROM v_caste_income_profile
    UNION ALL SELECT 'v_budget_utilisation', count(*), sum(budget_allocated_cr_rs) FROM v_budget_utilisation
) AS totals(view_name, row_count, total)
