-- uses: screened_installments
SELECT v['installment_no']::SMALLINT AS installment_no,
       v['credit_date']::DATE AS credit_date,
       v['period_covered'] AS period_covered,
       v['amount_per_beneficiary_rs']::SMALLINT AS amount_per_beneficiary_rs,
       v['beneficiaries_paid']::INT AS beneficiaries_paid,
       v['total_disbursed_cr_rs']::DECIMAL(8, 2) AS total_disbursed_cr_rs,
       v['cumulative_disbursed_cr_rs']::DECIMAL(10, 2) AS cumulative_disbursed_cr_rs,
       v['notes'] AS notes,
       fiscal_year
FROM screened_installments
WHERE is_sound AND is_budgeted
