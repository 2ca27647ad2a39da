-- The data lines that have 37 fields, under the names of the staged columns.
-- uses: split_lines
SELECT line_id, file_name,
       fields[1] AS beneficiary_id, fields[2] AS application_id, fields[3] AS application_date,
       fields[4] AS application_mode, fields[5] AS district, fields[6] AS division, fields[7] AS area_type,
       fields[8] AS taluka_ward_anganwadi, fields[9] AS declared_gender, fields[10] AS age_at_application,
       fields[11] AS birth_year_approx, fields[12] AS marital_status, fields[13] AS caste_category,
       fields[14] AS annual_family_income_rs, fields[15] AS ration_card_type,
       fields[16] AS family_member_govt_employee, fields[17] AS income_tax_payer_in_family,
       fields[18] AS also_on_namo_shetkari_scheme, fields[19] AS domicile_proof_type,
       fields[20] AS income_proof_submitted, fields[21] AS hamipatra_declaration_submitted,
       fields[22] AS aadhaar_number_masked, fields[23] AS bank_name, fields[24] AS bank_account_masked,
       fields[25] AS ifsc_code, fields[26] AS aadhaar_bank_linked_npci, fields[27] AS ekyc_status,
       fields[28] AS application_status, fields[29] AS suspension_rejection_reason, fields[30] AS fraud_type_detected,
       fields[31] AS monthly_benefit_rs, fields[32] AS installments_received, fields[33] AS total_amount_received_rs,
       fields[34] AS dbt_transfer_status, fields[35] AS first_payment_date, fields[36] AS grievance_filed,
       fields[37] AS grievance_type
FROM split_lines
WHERE line_no <> 1 AND len(fields) = 37
