SELECT record_id, beneficiary_id, district, ground, monthly_benefit_rs, total_amount_received_rs
FROM (
    SELECT *,
           annual_family_income_rs >= 250000 AS income_over_cap,
           application_date NOT BETWEEN DATE '2024-07-01' AND DATE '2024-10-15' AS applied_outside_window,
           lower(declared_gender) = 'male' AS declared_male,
           lower(family_member_govt_employee) = 'yes' AS govt_employee_in_family,
           lower(income_tax_payer_in_family) = 'yes' AS tax_payer_in_family,
           lower(fraud_type_detected) <> 'none' AS flagged_for_fraud,
           lower(also_on_namo_shetkari_scheme) = 'yes' AND monthly_benefit_rs > 500 AS full_benefit_on_second_scheme
    FROM beneficiary_register
) UNPIVOT (holds FOR ground IN (income_over_cap, applied_outside_window, declared_male, govt_employee_in_family,
                                tax_payer_in_family, flagged_for_fraud, full_benefit_on_second_scheme))
WHERE holds AND lower(application_status) = 'active'
