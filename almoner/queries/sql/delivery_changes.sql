-- uses: folded_register, kept_applicants
SELECT coalesce(r.beneficiary_id, lower(k.beneficiary_id)) AS beneficiary_id, record_id,
       CASE WHEN k.beneficiary_id IS NULL THEN 'missing' WHEN record_id IS NULL THEN 'new'
            ELSE 'changed' END AS change_type,
       r.application_status AS old_status, lower(k.application_status) AS new_status,
       k.total_amount_received_rs - r.amount AS amount_change_rs
FROM folded_register AS r FULL JOIN kept_applicants AS k ON r.beneficiary_id = lower(k.beneficiary_id)
WHERE (old_status = new_status AND amount_change_rs = 0 AND r.ekyc_status = lower(k.ekyc_status)
       AND r.dbt_transfer_status = lower(k.dbt_transfer_status)) IS NOT TRUE
