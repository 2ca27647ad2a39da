SELECT record_id, beneficiary_id, application_date, district, caste_category, annual_family_income_rs,
       application_status, monthly_benefit_rs, installments_received, total_amount_received_rs, ekyc_status
FROM beneficiary_register
ORDER BY record_id
LIMIT 5
