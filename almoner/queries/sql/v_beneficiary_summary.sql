-- uses: load_districts, register_bands
SELECT r.* EXCLUDE (taluka_ward_anganwadi, birth_year_approx, income_proof_submitted, aadhaar_number_masked,
                    bank_account_masked, ifsc_code),
       year(application_date)::INT AS application_year,
       month(application_date)::INT AS application_month,
       monthname(application_date) AS application_month_name,
       age_group, income_band, approx_urban_pct, fraud_risk_score, estimated_real_beneficiaries,
       (lower(application_status) = 'active')::INT AS is_active,
       (lower(application_status) ^@ 'suspended')::INT AS is_suspended,
       (lower(fraud_type_detected) <> 'none')::INT AS is_fraud
FROM beneficiary_register AS r
JOIN register_bands USING (record_id)
JOIN load_districts AS d ON lower(r.district) = lower(d.district)
