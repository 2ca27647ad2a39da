-- uses: suspension_reasons, division_suspension_rank, lowest_active_districts, division_scorecard
-- uses: fraud_loss_breakdown, channel_fraud_risk, bank_transfer_performance, ekyc_gap_subtotals
-- uses: installment_trend, application_cohorts, caste_equity, underserved_segments
SELECT report_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'suspension_reasons', count(*), sum(total_rs_already_paid) FROM suspension_reasons
    UNION ALL SELECT 'division_suspension_rank', count(*), sum(total_suspended) FROM division_suspension_rank
    UNION ALL SELECT 'lowest_active_districts', count(*), sum(total_applications) FROM lowest_active_districts
    UNION ALL SELECT 'division_scorecard', count(*), sum(active_beneficiaries) FROM division_scorecard
    UNION ALL SELECT 'fraud_loss_breakdown', count(*), sum(total_loss_rs) FROM fraud_loss_breakdown
    UNION ALL SELECT 'channel_fraud_risk', count(*), sum(fraud_cases) FROM channel_fraud_risk
    UNION ALL SELECT 'bank_transfer_performance', count(*), sum(monthly_benefit_at_risk_rs)
FROM bank_transfer_performance
    UNION ALL SELECT 'ekyc_gap_subtotals', count(*), sum(suspended_due_to_ekyc) FROM ekyc_gap_subtotals
    UNION ALL SELECT 'installment_trend', count(*), sum(beneficiaries_paid) FROM installment_trend
    UNION ALL SELECT 'application_cohorts', count(*), sum(total_disbursed_rs) FROM application_cohorts
    UNION ALL SELECT 'caste_equity', count(*), sum(grievances_filed) FROM caste_equity
    UNION ALL SELECT 'underserved_segments', count(*), sum(total_beneficiaries) FROM underserved_segments
) AS totals(report_name, row_count, total)
