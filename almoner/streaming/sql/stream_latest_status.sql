SELECT lower(u.beneficiary_id) AS beneficiary_id, update_id, changed_at,
       lower(u.application_status) AS application_status,
       lower(u.suspension_rejection_reason) AS suspension_rejection_reason
FROM beneficiary_updates AS u
WHERE u.beneficiary_id IS NOT NULL AND u.application_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(u.beneficiary_id) ORDER BY changed_at DESC, update_id DESC) = 1
