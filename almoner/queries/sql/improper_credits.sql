-- uses: status_history
WITH credits AS (
    SELECT DISTINCT update_id, lower(beneficiary_id) AS person, changed_at AS credited_at
    FROM beneficiary_updates
    WHERE beneficiary_id IS NOT NULL AND lower(dbt_transfer_status) = 'credited successfully'
),
newest AS (
    FROM beneficiary_register QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(beneficiary_id))
)
SELECT update_id, person AS beneficiary_id, credited_at,
       coalesce(h.application_status, lower(r.application_status)) AS status_then,
       CASE WHEN h.valid_from IS NOT NULL THEN 'feed' WHEN record_id IS NOT NULL THEN 'register' ELSE 'unknown' END
           AS status_source,
       h.valid_from AS status_since, monthly_benefit_rs,
       (SELECT min(later.valid_from) FROM status_history AS later
        WHERE later.beneficiary_id = person AND later.application_status = 'active' AND later.valid_from > credited_at)
           AS next_active_at
FROM credits
ASOF LEFT JOIN status_history AS h ON h.beneficiary_id = person AND credited_at >= h.valid_from
LEFT JOIN newest AS r ON lower(r.beneficiary_id) = person
WHERE status_then IS DISTINCT FROM 'active'
