-- uses: load_installments, load_budgets
SELECT b.* EXCLUDE (budget_id),
       CASE WHEN b.avg_active_beneficiaries_cr > 0
            THEN b.actual_spent_cr_rs::BIGINT * 100000 // (b.avg_active_beneficiaries_cr * 100)::BIGINT * 0.001
       END::DECIMAL(14, 2) AS cost_per_beneficiary_per_year_rs,
       b.budget_allocated_cr_rs::BIGINT - earlier.budget_allocated_cr_rs AS budget_change_cr_yoy,
       payments AS total_beneficiary_payments_in_fy
FROM load_budgets AS b
LEFT JOIN (SELECT fiscal_year, sum(beneficiaries_paid)::BIGINT AS payments FROM load_installments GROUP BY ALL)
    USING (fiscal_year)
ASOF LEFT JOIN load_budgets AS earlier ON b.fiscal_year > earlier.fiscal_year
