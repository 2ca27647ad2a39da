-- uses: v_installment_tracker
SELECT * EXCLUDE (credit_date, notes, budget_allocated_cr_rs, disbursement_change_cr_mom),
       (100000 * beneficiary_change_mom // nullif(beneficiaries_paid - beneficiary_change_mom, 0)
           * 0.001)::DECIMAL(14, 2) AS beneficiary_change_mom_pct,
       CASE WHEN amount_per_beneficiary_rs = 3000 THEN 'Double Payment Month'
            WHEN beneficiary_change_mom < -1000000 THEN 'Major Drop — Audit/Suspension Event'
            WHEN beneficiary_change_mom > 500000 THEN 'Major Surge — New Registrations'
            ELSE 'Normal' END AS month_classification
FROM v_installment_tracker
