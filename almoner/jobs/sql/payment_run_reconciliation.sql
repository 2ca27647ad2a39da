-- uses: load_installments
WITH ledger AS (
    SELECT record_id, installment_no, round(monthly_benefit_rs::INT * amount_per_beneficiary_rs / 1500)::BIGINT AS rs,
           row_number() OVER (PARTITION BY record_id ORDER BY credit_date, installment_no) AS payment_no
    FROM beneficiary_register JOIN load_installments ON credit_date >= first_payment_date
    QUALIFY payment_no <= installments_received
)
SELECT installment_no, credit_date, count(record_id) AS records_paid, count(*) FILTER (payment_no = 1) AS first_payments,
       count(*) FILTER (payment_no = payments) AS last_payments, coalesce(sum(rs), 0)::BIGINT AS ledger_rs,
       (records_paid * 50.6 - beneficiaries_paid)::DECIMAL(22, 1) AS people_gap,
       (ledger_rs * 0.00000506)::DECIMAL(18, 2) AS estimated_cr_rs,
       (estimated_cr_rs - total_disbursed_cr_rs)::DECIMAL(19, 2) AS money_gap_cr_rs
FROM load_installments
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY record_id) AS payments FROM ledger) USING (installment_no)
GROUP BY installment_no, credit_date, beneficiaries_paid, total_disbursed_cr_rs
