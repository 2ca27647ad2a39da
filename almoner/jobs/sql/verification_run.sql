-- uses: first_records, v_status_breakdown, top_districts_by_payout, installment_timeline, top_fraud_cases
-- uses: quality_audit, v_budget_utilisation
SELECT grid_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'first_records', count(*), sum(annual_family_income_rs) FROM first_records
    UNION ALL SELECT 'v_status_breakdown', count(*), sum(beneficiary_count) FROM v_status_breakdown
    UNION ALL SELECT 'top_districts_by_payout', count(*), sum(active_beneficiaries) FROM top_districts_by_payout
    UNION ALL SELECT 'installment_timeline', count(*), sum(beneficiary_change_mom) FROM installment_timeline
    UNION ALL SELECT 'top_fraud_cases', count(*), sum(total_amount_received_rs) FROM top_fraud_cases
    UNION ALL SELECT 'quality_audit', count(*), sum(actual_value) FROM quality_audit
    UNION ALL SELECT 'v_budget_utilisation', count(*), sum(budget_change_cr_yoy) FROM v_budget_utilisation
) AS totals(grid_name, row_count, total)
