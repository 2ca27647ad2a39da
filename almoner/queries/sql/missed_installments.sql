-- uses: load_installments
SELECT record_id, beneficiary_id, district, installments_received, count(credit_date)::INT AS runs_due,
       runs_due - installments_received AS runs_missed, runs_missed::BIGINT * monthly_benefit_rs AS minimum_arrears_rs
FROM beneficiary_register LEFT JOIN load_installments ON credit_date >= coalesce(first_payment_date, application_date)
WHERE lower(application_status) = 'active'
GROUP BY record_id, beneficiary_id, district, installments_received, monthly_benefit_rs
HAVING runs_missed > 0
