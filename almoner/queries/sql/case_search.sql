SELECT record_id, beneficiary_id, district, application_date, application_status, suspension_rejection_reason,
       ekyc_status,
       (total_amount_received_rs * 0.00001)::DECIMAL(10, 5) AS amount_lakh
FROM beneficiary_register
WHERE lower(application_status) IN ('suspended due to ineligibility', 'suspended due to pending verification')
  AND application_date BETWEEN DATE '2024-08-20' AND DATE '2024-10-15'
  AND contains(lower(suspension_rejection_reason), 'ekyc') IS NOT FALSE
  AND total_amount_received_rs > 0
