-- uses: screened_budgets
SELECT row_number() OVER (ORDER BY v['fiscal_year']) AS budget_id,
       v['fiscal_year'] AS fiscal_year,
       v['budget_allocated_cr_rs']::INT AS budget_allocated_cr_rs,
       v['actual_spent_cr_rs']::INT AS actual_spent_cr_rs,
       v['utilisation_pct']::DECIMAL(5, 1) AS utilisation_pct,
       v['avg_active_beneficiaries_cr']::DECIMAL(4, 2) AS avg_active_beneficiaries_cr,
       v['months_operational']::SMALLINT AS months_operational,
       v['installments_released'] AS installments_released,
       v['key_events'] AS key_events
FROM screened_budgets
WHERE is_kept
