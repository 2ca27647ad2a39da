-- The register with text in lower case, and the conditions that reports count.
SELECT *,
       total_amount_received_rs::BIGINT AS amount,
       application_status = 'active' AS is_active,
       application_status IN ('suspended due to ineligibility', 'suspended due to pending verification')
           AS is_suspended,
       application_status ^@ 'suspended' AS in_any_suspension,
       fraud_type_detected <> 'none' AS is_fraud,
       ekyc_status = 'completed' AS is_verified,
       dbt_transfer_status = 'credited successfully' AS is_credited,
       dbt_transfer_status ^@ 'failed' AS has_failed,
       grievance_filed = 'yes' AS has_grievance
FROM (
    SELECT lower(COLUMNS(lambda name:
               NOT regexp_matches(name, '_date$|_rs$|^age_|^birth_|^installments_|^record_id$'))),
           COLUMNS('_date$|_rs$|^age_|^birth_|^installments_|^record_id$')
    FROM beneficiary_register
)
