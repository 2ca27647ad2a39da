WITH categories(priority, fraud_type, word, category) AS (
    VALUES (1, 'male registrant', NULL, 'Gender Fraud'),
           (2, 'govt employee in family', NULL, 'Income Ineligibility'),
           (3, NULL, 'duplicate', 'Duplicate Registration'),
           (4, NULL, 'ekyc', 'eKYC Non-Compliance'),
           (5, NULL, 'income', 'Income Ineligibility'),
           (6, NULL, 'domicile', 'Domicile Issue'),
           (7, NULL, 'pension', 'Dual Benefit')
)
SELECT record_id, beneficiary_id, district, division, area_type, declared_gender, age_at_application, caste_category,
       application_status, fraud_type_detected, suspension_rejection_reason, application_mode, bank_name, ekyc_status,
       aadhaar_bank_linked_npci, installments_received, total_amount_received_rs, grievance_filed,
       if(lower(fraud_type_detected) = 'none', 0, total_amount_received_rs) AS fraudulent_amount_rs,
       coalesce((
           SELECT arg_min(category, priority) FROM categories
           WHERE fraud_type = lower(fraud_type_detected) OR contains(lower(suspension_rejection_reason), word)
       ), 'Other / Pending') AS suspension_category
FROM beneficiary_register
WHERE (lower(application_status), lower(fraud_type_detected)) <> ('active', 'none')
