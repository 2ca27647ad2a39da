-- uses: typed_applicants
SELECT beneficiary_id, application_id, 'male_fraud_consistency' AS rule_name FROM typed_applicants
WHERE fraud_type_detected = 'Male Registrant' AND declared_gender = 'Female'
UNION ALL
SELECT beneficiary_id, application_id, 'active_ekyc' FROM typed_applicants
WHERE application_status = 'Active' AND ekyc_status <> 'Completed'
UNION ALL
SELECT beneficiary_id, application_id, 'pending_no_payment' FROM typed_applicants
WHERE application_status = 'Pending Approval' AND installments_received > 0
