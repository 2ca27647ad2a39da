-- uses: merged_register
WITH news AS (
    SELECT lower(beneficiary_id) AS person,
           last(u ORDER BY changed_at, update_id) FILTER (application_status IS NOT NULL) AS with_status,
           last(ekyc_status ORDER BY changed_at, update_id) FILTER (ekyc_status IS NOT NULL) AS new_ekyc,
           last(dbt_transfer_status ORDER BY changed_at, update_id) FILTER (dbt_transfer_status IS NOT NULL)
               AS new_transfer
    FROM beneficiary_updates AS u
    GROUP BY person
)
SELECT lower(r.district) AS district,
       lower(coalesce(with_status.application_status, r.application_status)) AS application_status,
       count(*) AS row_count, count(*) FILTER (outcome = 'inserted') AS inserted_rows,
       count(person) AS rows_with_updates,
       count(*) FILTER (lower(coalesce(new_ekyc, ekyc_status)) = 'completed') AS ekyc_completed,
       count(*) FILTER (lower(coalesce(new_transfer, dbt_transfer_status)) LIKE 'failed%') AS dbt_failed,
       count(if(with_status IS NULL, r.suspension_rejection_reason, with_status.suspension_rejection_reason))
           AS with_reason,
       sum(total_amount_received_rs)::BIGINT AS total_disbursed_rs
FROM merged_register AS r LEFT JOIN news ON person = lower(beneficiary_id)
GROUP BY 1, 2
