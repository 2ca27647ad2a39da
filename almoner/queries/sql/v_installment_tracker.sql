-- uses: load_installments, load_budgets
SELECT run.*, strftime(run.credit_date, '%B %Y') AS month_label, budget_allocated_cr_rs,
       ((run.cumulative_disbursed_cr_rs * 10000)::BIGINT // nullif(budget_allocated_cr_rs, 0) * 0.01)::DECIMAL(12, 1)
           AS cumulative_budget_used_pct,
       run.beneficiaries_paid::BIGINT - earlier.beneficiaries_paid AS beneficiary_change_mom,
       run.total_disbursed_cr_rs - earlier.total_disbursed_cr_rs AS disbursement_change_cr_mom
FROM load_installments AS run
JOIN load_budgets USING (fiscal_year)
ASOF LEFT JOIN load_installments AS earlier ON run.installment_no > earlier.installment_no
