-- Every staged applicant in the declared types, with known labels in their one spelling and no defaults applied.
-- uses: staged_records
WITH labels AS (
    SELECT ['Yes', 'No'] AS yes_no,
           ['Urban', 'Rural'] AS areas,
           ['Female', 'Male'] AS genders,
           ['Yellow (Below Poverty Line / Antyodaya)', 'Orange (Priority Household)',
            'White (Above Poverty Line)'] AS cards,
           ['Completed', 'Pending', 'Failed / Expired', 'Not Started'] AS ekyc_states,
           ['Active', 'Suspended due to Ineligibility', 'Suspended due to Pending Verification',
            'Pending Approval'] AS statuses,
           ['None', 'Male Registrant', 'Govt Employee in Family'] AS fraud_types
),
spellings AS (
    SELECT column_name, lower(label) AS lowered, label
    FROM (
        SELECT known.key AS column_name, unnest(known.value) AS label
        FROM (
            SELECT unnest(map_entries(MAP {
                'area_type': areas, 'declared_gender': genders, 'ration_card_type': cards, 'ekyc_status': ekyc_states,
                'application_status': statuses, 'fraud_type_detected': fraud_types,
                'dbt_transfer_status': ['Credited Successfully'],
                'family_member_govt_employee': yes_no, 'income_tax_payer_in_family': yes_no,
                'also_on_namo_shetkari_scheme': yes_no, 'hamipatra_declaration_submitted': yes_no,
                'aadhaar_bank_linked_npci': yes_no, 'grievance_filed': yes_no
            })) AS known
            FROM labels
        )
    )
    UNION ALL SELECT 'ration_card_type', 'yellow – bpl/antyodaya', cards[1] FROM labels
    UNION ALL SELECT 'application_status', 'suspended – ineligible', statuses[2] FROM labels
    UNION ALL SELECT 'application_status', 'suspended – pending verification', statuses[3] FROM labels
),
records AS (
    SELECT row_key, copies, map_from_entries(list((s.column_name, coalesce(label, value)))) AS v,
           bool_and(problem IS NULL AND NOT breaks_check) AS is_valid
    FROM staged_values AS s LEFT JOIN spellings AS p ON s.column_name = p.column_name AND lower(value) = lowered
    WHERE table_name = 'raw_beneficiaries'
    GROUP BY row_no, row_key, copies
)
SELECT v['beneficiary_id'] AS beneficiary_id,
       v['application_id'] AS application_id,
       v['application_date']::DATE AS application_date,
       v['application_mode'] AS application_mode,
       v['district'] AS district,
       v['division'] AS division,
       v['area_type'] AS area_type,
       v['taluka_ward_anganwadi'] AS taluka_ward_anganwadi,
       v['declared_gender'] AS declared_gender,
       v['age_at_application']::SMALLINT AS age_at_application,
       v['birth_year_approx']::SMALLINT AS birth_year_approx,
       v['marital_status'] AS marital_status,
       v['caste_category'] AS caste_category,
       v['annual_family_income_rs']::INT AS annual_family_income_rs,
       v['ration_card_type'] AS ration_card_type,
       v['family_member_govt_employee'] AS family_member_govt_employee,
       v['income_tax_payer_in_family'] AS income_tax_payer_in_family,
       v['also_on_namo_shetkari_scheme'] AS also_on_namo_shetkari_scheme,
       v['domicile_proof_type'] AS domicile_proof_type,
       v['income_proof_submitted'] AS income_proof_submitted,
       v['hamipatra_declaration_submitted'] AS hamipatra_declaration_submitted,
       v['aadhaar_number_masked'] AS aadhaar_number_masked,
       v['bank_name'] AS bank_name,
       v['bank_account_masked'] AS bank_account_masked,
       v['ifsc_code'] AS ifsc_code,
       v['aadhaar_bank_linked_npci'] AS aadhaar_bank_linked_npci,
       v['ekyc_status'] AS ekyc_status,
       v['application_status'] AS application_status,
       v['suspension_rejection_reason'] AS suspension_rejection_reason,
       v['fraud_type_detected'] AS fraud_type_detected,
       v['monthly_benefit_rs']::SMALLINT AS monthly_benefit_rs,
       v['installments_received']::SMALLINT AS installments_received,
       v['total_amount_received_rs']::INT AS total_amount_received_rs,
       v['dbt_transfer_status'] AS dbt_transfer_status,
       v['first_payment_date']::DATE AS first_payment_date,
       v['grievance_filed'] AS grievance_filed,
       v['grievance_type'] AS grievance_type,
       row_key,
       is_valid,
       ((fraud_type_detected = 'Male Registrant' AND declared_gender = 'Female')
        OR (application_status = 'Active' AND ekyc_status <> 'Completed')
        OR (application_status = 'Pending Approval' AND installments_received > 0)) IS TRUE AS breaks_rule
FROM (SELECT *, unnest(range(copies)) FROM records)
