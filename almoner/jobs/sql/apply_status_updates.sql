WITH news AS (
    SELECT lower(beneficiary_id) AS person, count(DISTINCT update_id) AS updates, max(changed_at) AS last_changed_at,
           last(u ORDER BY changed_at, update_id) FILTER (application_status IS NOT NULL) AS with_status,
           last(ekyc_status ORDER BY changed_at, update_id) FILTER (ekyc_status IS NOT NULL) AS new_ekyc,
           last(dbt_transfer_status ORDER BY changed_at, update_id) FILTER (dbt_transfer_status IS NOT NULL)
               AS new_transfer
    FROM beneficiary_updates AS u
    GROUP BY person
)
SELECT record_id, beneficiary_id,
       coalesce(with_status.application_status, r.application_status) AS application_status,
       if(with_status IS NULL, r.suspension_rejection_reason, with_status.suspension_rejection_reason)
           AS suspension_rejection_reason,
       coalesce(new_ekyc, r.ekyc_status) AS ekyc_status,
       coalesce(new_transfer, r.dbt_transfer_status) AS dbt_transfer_status,
       coalesce(news.updates, 0) AS updates, last_changed_at
FROM beneficiary_register AS r LEFT JOIN news ON person = lower(beneficiary_id)
